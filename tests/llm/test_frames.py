"""Tests for the Bloom filter join shared by the corpus operators."""

import pytest

from tests.support import assert_same_rows
from tidemill.llm import frames
from tidemill.llm.frames import bloom_filter_join, settle


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize(
    "filter_words", [1 << 21, 10, 1], ids=["roomy", "crowded", "left out"]
)
def test_bloom_filter_join_matches_regular_join(spark, monkeypatch, how, filter_words):
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", filter_words)
    left_df = spark.range(2000).selectExpr("int(nullif(id % 1000, 0)) AS key", "id")
    right_df = settle(
        spark.range(0, 1000, 7).selectExpr("id AS key", "-id AS found"), "keys"
    )
    assert_same_rows(
        bloom_filter_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how),
    )
