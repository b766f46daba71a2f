"""Export the outreach list, a CSV of members in priority order for the contact centre."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.sources.csv_files import read_csv, write_csv

LIST_NAME = "outreach_list.csv"
LIST_COLUMNS = (
    "member_id",
    "prioritization_score",
    "churn",
    "outreach",
    "signup_date",
    "rank",
)


def write_outreach_list(ranked_members: DataFrame, folder: str) -> DataFrame:
    """Write ranked members, overwriting any previous list, and return the list as read back.

    The input comes from a `Ranking`, whose partitions are already in rank order. Ranks therefore
    ascend within each file and across files in name order, without another shuffle.
    """
    path = f"{folder}/{LIST_NAME}"
    output_df = ranked_members.select(*LIST_COLUMNS)
    write_csv(output_df.sortWithinPartitions("rank"), path)
    return read_csv(ranked_members.sparkSession, path, output_df.schema)
