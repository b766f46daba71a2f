"""Test helpers for building input tables, running reference SQL and comparing results."""

import inspect
import sys
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.runtime import create_local_dataframe
from holdfast.sources.schemas import SCHEMAS

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LengthEncoder:
    """Stub encoder that maps each text to the vector [len(text), 1.0]."""

    def encode(self, texts):
        return np.array([[len(text), 1.0] for text in texts])


def make_table_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the given input table."""
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def write_rows(data_dir, table_name, rows, prefix=""):
    """Write tuples to Parquet with the schema of the given input table."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    pq.write_table(arrow_table, f"{data_dir}/{prefix}{table_name}.parquet")


def load(data_dir, table_name):
    """Read an input table into pandas, using nullable Int64 to avoid precision loss."""
    dtypes = {pa.int64(): pd.Int64Dtype()}
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas(
        types_mapper=dtypes.get
    )


def collect(df, *sort_columns):
    """Collect a Spark DataFrame into pandas, sorted by the given columns."""
    return (
        df.toArrow().to_pandas().sort_values(list(sort_columns)).reset_index(drop=True)
    )


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def pair_jobs_with_sql(jobs_module, sql_module):
    """Map job names to (function, SQL) pairs for jobs with a matching uppercase SQL constant."""
    return {
        name: (job, getattr(sql_module, name.upper()))
        for name, job in inspect.getmembers(jobs_module, inspect.isfunction)
        if job.__module__ == jobs_module.__name__ and hasattr(sql_module, name.upper())
    }


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    ordered_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in ordered_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            arrays = [column.drop_null().to_numpy() for column in (left, right)]
            np.testing.assert_allclose(
                *arrays, 1e-9, 1e-9, equal_nan=False, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def pairwise_auc(scores, labels):
    """Compute exact ROC AUC from the Mann-Whitney U statistic, using average ranks for ties."""
    is_positive = np.asarray(labels) == 1
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    rank_sum = pd.Series(np.asarray(scores)).rank()[is_positive].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
