"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import re

import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from tests.llm.support import rows_of
from tests.support import to_sorted_tuples
from yieldcast.llm import secret_scan

HEX = hashlib.sha1(b"made up").hexdigest()
SECRETS = [
    ('so token = "', HEX, '" and on'),
    ("née AKIA! ", "AKIA" + "QZ3M7XW2KD5TB6RJ", ", it said"),
    ("", "ghp_" + "q7Lm2Xv9Rb4Tz1Kc8Wd3Hn6Jy5Pf0Gs2Ue7A", ""),
    ("mysql://root:", "x8Kq2mZ7vB4n", "@host/db"),
    ("db_password: ", "T4k!9zQw2#Lp", "\nnext: line"),
]
NON_SECRETS = [
    f"Fixed in commit {HEX} last week.",
    'api_key = "your_secret_key_here"',
    "See docs/build/html/reference/index2 or call getConnectionProperty().",
    "Card 4245100581169930, mail jo.81@mail7.example.com, Donaudampfschifffahrtsgesellschaft.",
]


def test_tree_sql_matches_spark_ml_predictions(spark):
    df = spark.range(300).selectExpr(
        "array(sin(id), id % 7 * 1e-9) AS f", "id % 3 % 2 AS label"
    )
    df = df.withColumn("features", array_to_vector("f")).coalesce(1)
    tree = DecisionTreeClassifier(maxDepth=6).fit(df)
    prediction_sql = secret_scan._tree_to_sql(tree.toDebugString)
    mismatches = tree.transform(df).where(f"prediction != {prediction_sql}")
    assert tree.depth > 3 and mismatches.isEmpty()
