"""Aggregate member visits by topic. Terms are matched once per distinct text, not per visit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from holdfast.functions.numbers import sum_or_zero
from holdfast.functions.text import mentioned_topics
from holdfast.functions.times import utc_date
from holdfast.operators.skew import drop_null_members
from holdfast.operators.texts import (
    TEXT_KEY,
    TextLookup,
    aggregate_distinct_texts,
    text_key,
)
from holdfast.programme import CONDITION_TERMS, TOPIC_TERMS

Terms = Mapping[str, Sequence[str]]

_BYTES_PER_TOPIC = 16


def compute_topic_exposure(visits: DataFrame, terms: Terms = TOPIC_TERMS) -> DataFrame:
    """Return the count and share of each member's visits for every topic they visited."""
    keyed_visits = drop_null_members(visits).select("member_id", *text_key())
    topic_counts = [count_if(array_contains("topics", topic)) for topic in terms]
    counts_by_topic = map_from_arrays(lit(list(terms)), array(*topic_counts))
    return (
        _build_topic_lookup(visits, terms)
        .attach(keyed_visits)
        .groupBy("member_id")
        .agg(count("*").alias("visits"), counts_by_topic.alias("per_topic"))
        .select(
            "member_id", "visits", explode("per_topic").alias("topic", "visit_count")
        )
        .where(col("visit_count") > 0)
        .withColumn("visit_share", col("visit_count") / col("visits"))
        .drop("visits")
    )


def count_visits_since_diagnosis(
    claims: DataFrame, visits: DataFrame, terms: Terms = CONDITION_TERMS
) -> DataFrame:
    """Count relevant visits on or after the first diagnosis date, per member and claimed ICD code.

    Visits are pre-aggregated by day so that heavy members cannot skew the join with diagnoses.
    """
    diagnoses = (
        drop_null_members(claims)
        .where(col("icd_code").isin(list(terms)) & col("diagnosis_date").isNotNull())
        .groupBy("member_id", "icd_code")
        .agg(F.min("diagnosis_date").alias("first_diagnosis"))
    )
    valid_visits = drop_null_members(visits).where(col("event_time").isNotNull())
    daily_visits = (
        _build_topic_lookup(visits, terms)
        .attach(valid_visits.select("member_id", "event_time", *text_key()))
        .withColumn("icd_code", explode("topics"))
        .groupBy("member_id", "icd_code", utc_date("event_time").alias("day"))
        .agg(count("*").alias("visits"), F.min("event_time").alias("first_visit"))
    )
    is_since_diagnosis = col("day") >= col("first_diagnosis")
    return (
        diagnoses.join(daily_visits, ["member_id", "icd_code"], "left")
        .groupBy("member_id", "icd_code", "first_diagnosis")
        .agg(
            sum_or_zero(when(is_since_diagnosis, col("visits"))).alias(
                "relevant_visits"
            ),
            F.min(when(is_since_diagnosis, col("first_visit"))).alias(
                "first_relevant_visit"
            ),
        )
    )


def _build_topic_lookup(visits: DataFrame, terms: Terms) -> TextLookup:
    topics = mentioned_topics(col("visit_text"), terms).alias("topics")
    lookup_df = aggregate_distinct_texts(visits).select(
        *TEXT_KEY, "visit_count", topics
    )
    return TextLookup.of(
        lookup_df, sum(_BYTES_PER_TOPIC + len(topic.encode()) for topic in terms)
    )
