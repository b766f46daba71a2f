"""Build the feature table: one zero-filled row per member, in a layout fitted on training data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    flatten,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
    zip_with,
)

from holdfast.dataset import Dataset
from holdfast.functions.text import visit_text
from holdfast.operators.basis import DIMENSIONS
from holdfast.operators.categories import (
    CATEGORY_KEY,
    Vocabulary,
    category_counts,
    category_key,
    category_rows,
    category_totals,
    store_vocabularies,
    vocabulary_table,
)
from holdfast.operators.embeddings import TextEmbedding, embed_texts
from holdfast.operators.encoders import TextEncoder
from holdfast.operators.gaps import batched_gap_features, gap_columns, gap_features
from holdfast.operators.members import distinct_members
from holdfast.operators.profiles import build_reading_profiles
from holdfast.operators.skew import SkewSplit, split_heavy_members, drop_null_members
from holdfast.operators.texts import (
    TEXT_KEY,
    TextLookup,
    aggregate_distinct_texts,
    text_key,
)
from holdfast.runtime import run_concurrently, materialize

TITLE_COLUMNS = ("title_count", "title_nunique")
GAP_COLUMNS = (*gap_columns("visits"), *gap_columns("usage"))
LABEL_COLUMNS = ("signup_date", "churn", "outreach", "subset")


def visit_summary(visits: DataFrame) -> DataFrame:
    """Compute title counts and visit gap features for each member."""
    split = _partition_by_member(_packed(visits), CATEGORY_KEY)
    titles = split.map(
        lambda df: category_counts(df).groupBy("member_id").agg(*category_totals())
    )
    counts = titles.union().toDF("member_id", *TITLE_COLUMNS)
    return counts.hint("merge").join(gap_features(split, "visits"), "member_id", "left")


def _packed(visits: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Select `member_id` and pack each visit's timestamp, title key and extra keys into an array.

    Spark cannot prune array elements, so all features that read it share one scan and one shuffle.
    """
    packed_col = array(unix_micros("event_time"), *category_key("title"), *extra_keys)
    return visits.select("member_id", packed_col.alias("numbers"))


def _partition_by_member(
    packed_visits: DataFrame | SkewSplit, keys: list[str]
) -> SkewSplit:
    """Split off heavy members, repartition the rest by `member_id` and unpack the visit columns."""
    packed_col = col("numbers")
    key_cols = [
        zeroifnull(packed_col[index]).alias(key) for index, key in enumerate(keys, 1)
    ]
    event_time = timestamp_micros(packed_col[0]).alias("event_time")
    split = split_heavy_members(packed_visits, costly=True)
    split = replace(split, light=split.light.repartition("member_id"))
    return split.map(lambda df: df.select("member_id", event_time, *key_cols))


def activity_summary(dataset: Dataset) -> DataFrame:
    """Compute the zero-filled features that require no fitting, for every member in any table."""
    members = distinct_members(*dataset.tables.values())
    visits, usage = run_concurrently(
        members.sparkSession,
        lambda: visit_summary(dataset.web_visits),
        lambda: gap_features(dataset.app_usage, "usage"),
    )
    return (
        members.join(visits.hint("merge"), "member_id", "left")
        .join(usage.hint("merge"), "member_id", "left")
        .fillna(0)
    )


@dataclass(frozen=True)
class Activity:
    """Preprocessed tables that need no fitted state and can be built concurrently with fitting.

    `visits` has a category key and a text key, and `claims` has a category key. `members` holds the
    usage gap features and any labels. One `Activity` can be reused across several layouts.
    """

    visits: SkewSplit
    visit_gaps: DataFrame
    claims: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, dataset: Dataset) -> Activity:
        """Preprocess the tables of a dataset."""
        visits = _packed(dataset.web_visits, *text_key())
        return cls._prepare(
            visits, dataset.app_usage, dataset.claims, dataset.churn_labels
        )

    @classmethod
    def of_splits(
        cls, visits: SkewSplit, usage: SkewSplit, claims: SkewSplit
    ) -> Activity:
        """Preprocess tables that are already split for skew. `visits` must have a text key."""
        return cls._prepare(
            visits.map(lambda df: _packed(df, *TEXT_KEY)), usage, claims.union()
        )

    @classmethod
    def _prepare(
        cls,
        packed_visits: DataFrame | SkewSplit,
        usage: DataFrame | SkewSplit,
        claims: DataFrame,
        labels: DataFrame | None = None,
    ) -> Activity:
        def prepare_visits() -> tuple[SkewSplit, DataFrame]:
            visits = _partition_by_member(packed_visits, CATEGORY_KEY + TEXT_KEY)
            return visits, batched_gap_features(visits, "visits")

        def prepare_members() -> DataFrame:
            members = batched_gap_features(usage, "usage")
            if labels is not None:
                members = members.join(drop_null_members(labels), "member_id", "full")
            return materialize(members)

        visits, members = run_concurrently(
            claims.sparkSession, prepare_visits, prepare_members
        )
        claims = drop_null_members(claims).select(
            "member_id", *category_key("icd_code")
        )
        return cls(*visits, claims, members)


@dataclass(frozen=True)
class FeatureLayout:
    """The feature table's vocabularies and text embedding, fitted on training data.

    All datasets transformed with one layout have the same features in the same order. Titles and
    codes unseen in training get no count of their own, but still contribute to all other features.
    """

    pages: Vocabulary
    codes: Vocabulary
    embedding: TextEmbedding

    @classmethod
    def fit(
        cls,
        dataset: Dataset,
        encoder: TextEncoder,
        dimensions: int = DIMENSIONS,
        train_filter: Column | None = None,
    ) -> tuple[FeatureLayout, TextLookup]:
        """Fit a layout and return it with a vector lookup for all texts in the dataset.

        `train_filter` is a predicate on `member_id`; members that do not match are excluded from
        fitting. The visits are read once, and each text is encoded once.
        """
        train_filter = lit(True) if train_filter is None else train_filter
        is_train = col("fitting")
        pages = dataset.web_visits.groupBy("title", "description")
        pages = materialize(
            pages.agg(
                count("*").alias("visits"), bool_or(train_filter).alias("fitting")
            )
        )

        def fit_embedding() -> tuple[TextEmbedding, TextLookup]:
            texts = pages.groupBy(visit_text().alias("visit_text")).agg(
                F.sum("visits").alias("visit_count"), bool_or(is_train).alias("fitting")
            )
            embedded_texts = embed_texts(
                texts.select("*", *text_key("visit_text")), encoder
            )
            embedded_texts = materialize(embedded_texts.drop("visit_text"))
            embedding = TextEmbedding.fit(
                embedded_texts.where(is_train), encoder, dimensions
            )
            return embedding, embedding.lookup(embedding.vectors(embedded_texts))

        categories = category_rows(
            pages.where(is_train).withColumn("member_id", lit(None)),
            dataset.claims.where(train_filter),
        )
        (embedding, vectors), vocabularies = run_concurrently(
            pages.sparkSession,
            fit_embedding,
            lambda: store_vocabularies(vocabulary_table(categories)),
        )
        return cls(*vocabularies, embedding), vectors

    @classmethod
    def fit_transform(
        cls,
        dataset: Dataset,
        encoder: TextEncoder,
        dimensions: int = DIMENSIONS,
        train_filter: Column | None = None,
        activity: Callable[[], Activity] | None = None,
    ) -> tuple[FeatureLayout, DataFrame]:
        """Fit a layout and build the feature table for the whole dataset.

        Pass `activity` to supply a shared `Activity` instead of building a new one.
        """
        (layout, vectors), activity = run_concurrently(
            dataset.web_visits.sparkSession,
            lambda: cls.fit(dataset, encoder, dimensions, train_filter),
            activity or (lambda: Activity.of(dataset)),
        )
        return layout, layout.assemble(activity, vectors)

    def transform(self, dataset: Dataset) -> DataFrame:
        """Build a dataset's feature table. Each member's features depend only on their own rows."""
        texts = aggregate_distinct_texts(dataset.web_visits)
        activity, vectors = run_concurrently(
            texts.sparkSession,
            lambda: Activity.of(dataset),
            lambda: self.embedding.lookup(self.embedding.vectors(texts)),
        )
        return self.assemble(activity, vectors)

    def assemble(self, activity: Activity, vectors: TextLookup) -> DataFrame:
        """Build the feature table from preprocessed activity and its text vectors.

        Each table is aggregated to one row per member before joining, and counts stay sparse until
        after the joins. Only the last join adds members, so wide rows are shuffled only once.
        """
        pages = activity.visits.map(self.pages.count).union()
        pages = pages.toDF("member_id", "pages", *TITLE_COLUMNS)
        codes = self.codes.count(activity.claims).select("member_id", "slot_counts")
        profiles = build_reading_profiles(
            activity.visits, vectors, self.embedding.width, by_member=True
        )
        zeros = array_repeat(lit(0.0), self.embedding.width)
        return (
            activity.visit_gaps.join(pages.hint("merge"), "member_id", "left")
            .join(profiles.hint("merge"), "member_id", "left")
            .join(
                activity.members.join(codes, "member_id", "full"), "member_id", "full"
            )
            .select(
                "member_id",
                coalesce("emb_mean", zeros).alias("emb_mean"),
                coalesce("emb_std", zeros).alias("emb_std"),
                self.pages.dense("pages").alias("page_counts"),
                *TITLE_COLUMNS,
                *GAP_COLUMNS,
                self.codes.dense("slot_counts").alias("code_counts"),
                *label_columns(activity.members),
            )
            .fillna(0)
        )

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in `feature_array` order."""
        components = range(self.embedding.width)
        return [
            *[
                f"visit_emb_{i}_{statistic}"
                for i in components
                for statistic in ("mean", "std")
            ],
            *self.pages.column_names,
            *TITLE_COLUMNS,
            *GAP_COLUMNS,
            *self.codes.column_names,
        ]

    def widen(self, features: DataFrame) -> DataFrame:
        """Flatten a feature table to one column per feature, for tools without array support."""
        components = range(self.embedding.width)
        source_exprs = [
            *[
                f"emb_{statistic}[{i}]"
                for i in components
                for statistic in ("mean", "std")
            ],
            *[f"page_counts[{slot}]" for slot in range(len(self.pages))],
            *TITLE_COLUMNS,
            *GAP_COLUMNS,
            *[f"code_counts[{slot}]" for slot in range(len(self.codes))],
        ]
        select_exprs = [
            f"{expr} AS {name}" for expr, name in zip(source_exprs, self.feature_names)
        ]
        return features.selectExpr("member_id", *select_exprs, *label_columns(features))


def feature_array() -> Column:
    """Concatenate all features into one array, excluding the ID, label, outreach flag and date."""
    return concat(
        flatten(zip_with("emb_mean", "emb_std", lambda mean, std: array(mean, std))),
        col("page_counts").cast("array<double>"),
        array(*TITLE_COLUMNS).cast("array<double>"),
        array(*GAP_COLUMNS),
        col("code_counts").cast("array<double>"),
    )


def label_columns(features: DataFrame) -> list[str]:
    """Return a feature table's label columns, or an empty list if its dataset had no labels."""
    return [name for name in LABEL_COLUMNS if name in features.columns]
