"""Test that partitioned writes do not buffer a task's rows in memory, regardless of session config."""

import re

from holdfast.sources.tables import write_table
from tests.support import assert_same_rows
from tests.work import recorded_work


def test_partitioned_write_does_not_buffer_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    input_df = session.range(1_000).selectExpr(
        "id", "if(id % 10 = 0, 'few', 'many') AS subset"
    )
    with recorded_work(session, tmp_path):
        written_df = write_table(input_df, str(tmp_path), "rows", ["subset"])
    peak_memory_values = re.findall(
        r'"Peak Execution Memory":(\d+)', (tmp_path / "events").read_text()
    )
    assert set(peak_memory_values) == {"0"}
    assert_same_rows(written_df, input_df)
