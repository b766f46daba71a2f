"""Explicit schemas for all input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ID = LongType()
_FLAG = IntegerType()
_TEXT = StringType()

# The four tables of a dataset, with their columns in file order.
DATASET_SCHEMAS = {
    "web_visits": _build_schema(
        member_id=_ID,
        url=_TEXT,
        title=_TEXT,
        description=_TEXT,
        event_time=TimestampType(),
    ),
    "app_usage": _build_schema(
        member_id=_ID, event_type=_TEXT, event_time=TimestampType()
    ),
    "claims": _build_schema(member_id=_ID, icd_code=_TEXT, diagnosis_date=DateType()),
    "churn_labels": _build_schema(
        member_id=_ID, signup_date=DateType(), churn=_FLAG, outreach=_FLAG
    ),
}

SCHEMAS = {
    **DATASET_SCHEMAS,
    "scored_members": _build_schema(
        member_id=_ID,
        prioritization_score=DoubleType(),
        churn=_FLAG,
        outreach=_FLAG,
        signup_date=DateType(),
    ),
    "csv_lines": _build_schema(file_name=_TEXT, line_no=LongType(), line_text=_TEXT),
    "word_vectors": _build_schema(word=_TEXT, embedding=ArrayType(FloatType())),
}

# Superset of the four table schemas. Columns that a record's table lacks are null.
RECORD_SCHEMA = _build_schema(
    member_id=_ID,
    event_type=_TEXT,
    url=_TEXT,
    title=_TEXT,
    description=_TEXT,
    event_time=TimestampType(),
    icd_code=_TEXT,
    diagnosis_date=DateType(),
    signup_date=DateType(),
    churn=_FLAG,
    outreach=_FLAG,
)

# Table name prefix for each dataset.
DATASET_PREFIXES = {"train": "", "test": "test_"}
