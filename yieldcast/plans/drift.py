"""Measure feature drift between the training history and the test period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldcast.operators.drift import compute_drift
from yieldcast.plans.feature_set import build_season_recency_rules
from yieldcast.plans.preparation import load_prepared_panels
from yieldcast.session import checkpointed
from yieldcast.sources import Inputs, Store
from yieldcast.sources.schemas import ROW_KEYS, TARGET, numeric_columns


def train_test_drift(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each prepared feature's drift against the full, same-season and recent history.

    A small distance favours training on that subset. A large distance for every subset, or a jump
    in the null rate, suggests a broken source.
    """
    inputs = Inputs(spark, input_dir)
    panel_df, test_df = load_prepared_panels(inputs, Store(spark, output_dir))
    features = numeric_columns(panel_df, exclude=[*ROW_KEYS, TARGET])
    train_df = panel_df.where(f"{TARGET} IS NOT NULL").select("obs_date", *features)
    subset_filters = {
        name: ~rule.picks(train_df)
        for name, rule in build_season_recency_rules(inputs).items()
    }
    return checkpointed(
        compute_drift(
            train_df, {"all": F.lit(True), **subset_filters}, test_df, features
        )
    )
