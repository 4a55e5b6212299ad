"""Categorical encoding. Codes are always fitted on training rows and then applied with a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldcast.functions.numeric import quoted
from yieldcast.operators.folds import Split
from yieldcast.operators.keyed import prepare_for_skew_join
from yieldcast.operators.ranking import with_rank
from yieldcast.sources.schemas import numeric_columns, require_columns

LABEL_KEY = ("feature", "label_text", "label_number")
TARGET_MEANS = ("gen_mean", "gen_month_mean")

_UNORDERED_METADATA_KEY = "unordered"


def _melt_labels(df: DataFrame, features: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot the non-null values of ``features``. Numbers stay numeric so 9 sorts before 10."""
    require_columns(df, features, "the table to encode")
    numeric = numeric_columns(df)
    structs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.expr(
                f"string({'NULL' if name in numeric else quoted(name)}) AS label_text"
            ),
            F.expr(
                f"double({quoted(name) if name in numeric else 'NULL'}) AS label_number"
            ),
        )
        for name in features
    ]
    labels = df.select(*id_columns, F.inline(F.array(*structs)))
    return labels.where("label_text IS NOT NULL OR label_number IS NOT NULL")


def fit_label_codes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assign a zero-based ``label_code`` to each feature's distinct values in ascending order."""
    counts = (
        _melt_labels(df, features).groupBy(*LABEL_KEY).agg(F.count("*").alias("n_rows"))
    )
    ranked = with_rank(
        counts, ["label_text", "label_number"], "rank", groups=["feature"]
    )
    return ranked.selectExpr(
        "feature", "int(rank) AS label_code", *LABEL_KEY[1:], "n_rows"
    )


def fit_target_codes(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Encode each category as the mean ``target`` of its rows.

    Target encoding lets a tree find the optimal squared-error split of the categories at any
    cardinality, which alphabetically ordered codes do not allow.
    """
    labels = _melt_labels(df.withColumn("_target", F.col(target)), features, "_target")
    return labels.groupBy(*LABEL_KEY).agg(
        F.avg("_target").alias("label_code"), F.count("*").alias("n_rows")
    )


def with_codes(df: DataFrame, codes: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``<feature>_code`` for each feature. Null and unseen values get a null code."""
    require_columns(df, features, "the table to encode")
    numeric = numeric_columns(df)
    for name in features:
        label = F.col("label_number" if name in numeric else "label_text").alias(name)
        lookup = codes.where(F.col("feature") == name)
        df = df.join(
            lookup.select(label, F.col("label_code").alias(f"{name}_code")),
            name,
            "left",
        )
    return df


def mark_unordered(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Mark encoded columns as unordered so that a tree can split on any subset of categories."""
    for name in names:
        df = df.withMetadata(name, {_UNORDERED_METADATA_KEY: True})
    return df


def unordered_columns(df: DataFrame) -> set[str]:
    return {
        field.name for field in df.schema if field.metadata.get(_UNORDERED_METADATA_KEY)
    }


def most_frequent_codes(df: DataFrame, column: str, n: int) -> list[int]:
    """Return the ``n`` most frequent values of an encoded column."""
    counts = df.dropna(subset=column).groupBy(column).count()
    return [
        code for code, _ in counts.orderBy(F.desc("count"), column).limit(n).collect()
    ]


def has_unseen(features: Sequence[str]) -> Column:
    """Return whether the row has a non-null value that ``with_codes`` could not encode."""
    conditions = [
        f"{quoted(n)} IS NOT NULL AND {quoted(n + '_code')} IS NULL" for n in features
    ]
    return F.expr(" OR ".join(conditions))


def with_target_means(split: Split, target: str, role: str | None = None) -> DataFrame:
    """Return the split's ``memberships`` with each plant's overall and monthly target means.

    Both ``gen_mean`` and ``gen_month_mean`` are computed from the fold's training rows only.
    """
    return apply_target_means(
        split.memberships(role=role), fit_target_means(split, target)
    )


def fit_target_means(split: Split, target: str) -> DataFrame:
    """Compute overall and monthly target means per fold and plant from one pre-aggregation."""
    sums = split.rows.groupBy(
        "plant_id", "segment", F.month("obs_date").alias("month_no")
    ).agg(F.sum(target).alias("total"), F.count(target).alias("n"))
    mean_where = "try_divide(sum(IF({0}, total, NULL)), sum(IF({0}, n, NULL)))".format
    months = ", ".join(mean_where(f"month_no = {month}") for month in range(1, 13))
    return (
        split.memberships(sums, "train")
        .groupBy("fold_no", "plant_id")
        .agg(
            F.expr(f"{mean_where('true')} AS gen_mean"),
            F.expr(f"array({months}) AS month_means"),
        )
    )


def apply_target_means(memberships: DataFrame, means: DataFrame) -> DataFrame:
    """Join ``TARGET_MEANS`` to rows with a ``fold_no``. Means missing from a fold are null."""
    joined = memberships.join(
        prepare_for_skew_join(means), ["fold_no", "plant_id"], "left"
    )
    month_mean = F.element_at("month_means", F.month("obs_date"))
    return joined.withColumn("gen_month_mean", month_mean).drop("month_means")
