"""Test that large tables are exported as gzipped CSV without data loss."""

import gzip

from holdfast.plans.datasets import export_and_reload_dataset
from holdfast.sources import csv_files
from tests.support import assert_same_rows


def test_large_tables_are_gzipped_by_default(
    spark, awkward_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "MAX_PLAIN_ROWS", 1)
    gzip_result = export_and_reload_dataset(spark, awkward_data, f"{tmp_path}/zipped")
    plain_result = export_and_reload_dataset(
        spark, awkward_data, f"{tmp_path}/plain", "none"
    )
    assert_same_rows(gzip_result, plain_result)
    [gzip_path] = tmp_path.glob("zipped/train/web_visits.csv/*.csv.gz")
    [plain_path] = tmp_path.glob("plain/train/web_visits.csv/*.csv")
    assert gzip.decompress(gzip_path.read_bytes()) == plain_path.read_bytes()
