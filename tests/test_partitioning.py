"""Results do not depend on how Spark partitions the work."""

import os

import pytest

from sql_check import normalized
from wordcast.plans import queries

QUERIES = ["train_test_split", "sample_lines", "stratified_split", "build_english_model", "predict_backoff",
           "session_keystroke_learning"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_for_any_shuffle_width(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for width in ("2", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            rows = getattr(queries, name)(spark, folder).collect()
            results.append(normalized(tuple(r) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
