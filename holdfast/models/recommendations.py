"""Recommend health pages that a member has not read.

Pages whose titles mention the same topics form a category (`shelf`). A page's score is the
probability that the member visits its category, times its share of that category's readers. The
best unread pages in a category are therefore among its most popular, so members are joined only to
those candidates, avoiding a cross join with every page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from holdfast.functions.text import mentioned_topics
from holdfast.operators.ordering import OrderedRows
from holdfast.programme import TOPIC_TERMS
from holdfast.runtime import collect_bounded, typed_literal, materialize

# Weight, in visits, of the population prior used to smooth each member's category affinity.
PRIOR_VISITS = 8.0


def recommend_pages(page_visits: DataFrame, top_n: int) -> DataFrame:
    """Return each member's top unread pages from materialized `visits` per member and title."""
    category = array_join(mentioned_topics(col("title"), TOPIC_TERMS), " ")
    pages = (
        page_visits.groupBy("title")
        .agg(count("*").alias("readers"))
        .withColumn("shelf", category)
    )
    pages = materialize(pages).where(col("shelf") != "")
    ordered = OrderedRows(
        pages, [-col("readers"), "title"], ["shelf"], {"reads": "readers"}
    )
    pages = materialize(ordered.rows().withColumnRenamed("rank", "place"))

    totals = pages.groupBy("shelf").agg(F.sum("readers"))
    category_reads = dict(collect_bounded(totals, 2 ** len(TOPIC_TERMS), "shelves"))
    categories = explode(typed_literal(sorted(category_reads), "array<string>")).alias(
        "shelf"
    )
    history = page_visits.join(pages.select("title", "shelf"), "title").groupBy(
        "member_id", "shelf"
    )
    history = history.agg(
        count("*").alias("pages_read"), F.sum("visits").alias("visits")
    )
    prior = PRIOR_VISITS * col("reads_total") / max(sum(category_reads.values()), 1)
    affinity = (col("visits") + prior) / (col("all_visits") + PRIOR_VISITS)
    rank_window = Window.partitionBy("member_id").orderBy(desc("score"), "title")
    return (
        page_visits.select("member_id")
        .distinct()
        .select("member_id", categories)
        .join(history, ["member_id", "shelf"], "left")
        .fillna(0)
        .withColumn("all_visits", F.sum("visits").over(Window.partitionBy("member_id")))
        .withColumn("place", explode(sequence(lit(1), col("pages_read") + top_n)))
        .join(pages, ["shelf", "place"])
        .join(page_visits, ["member_id", "title"], "left_anti")
        .withColumn("score", affinity * col("readers") / col("reads_total"))
        .select(
            "member_id", row_number().over(rank_window).alias("rank"), "title", "score"
        )
        .where(col("rank") <= top_n)
    )
