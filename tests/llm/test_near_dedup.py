"""Grouping near duplicates."""

import numpy as np
import pytest

from tests.llm.brute_force import expected_duplicate_groups, shingle_set
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    assign_random_ids,
    table,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tidemill.llm.minhash import MinHasher, SimilarityConfig
from tidemill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tidemill.llm.near_misses import split_by_first_shared_shingle


def make_near_duplicate_corpus() -> list[tuple]:
    article = random_text(1, 150)
    boilerplate = random_text(2, 60)
    long_text = random_text(3, 20_000)
    chain_text = random_text(4, 400)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[article] * 30,
        article.upper(),
        # Variants near the threshold: some match the article, some only each other, some nothing.
        *(replace_random_words(article, 1 + seed % 5, seed) for seed in range(80)),
        *(
            replace_random_words(
                replace_random_words(article, 5, 4 + 5 * seed), 1, 1000 + seed
            )
            for seed in range(10)
        ),
        *(
            f"{boilerplate} {random_text(100 + seed, 1 + seed % 25)}"
            for seed in range(60)
        ),
        # Sliding windows form a transitive chain in which only adjacent texts are similar.
        *(
            " ".join(chain_text.split()[start : start + 100])
            for start in range(0, 300, 6)
        ),
        *(
            long_text,
            replace_random_words(long_text, 200, 1),
            replace_random_words(long_text, 800, 2),
        ),
        *("Few WORDS", "few words", "É few", "é few"),
    ]
    return assign_random_ids(texts)


@pytest.mark.parametrize(
    ("percent", "tile_shingles"), [(85, 500_000), (85, 3000), (80, 8000), (80, 900)]
)
def test_groups_match_brute_force_for_any_tile_size(spark, percent, tile_shingles):
    rows = make_near_duplicate_corpus()
    groups_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(percent / 100), tile_shingles
    )
    assert_same_rows(groups_df.drop("text"), expected_duplicate_groups(rows, percent))


def test_grouping_uses_inclusive_threshold_and_handles_null_and_duplicate_ids(spark):
    rows = [
        *(
            (1, random_text(1, 104)),
            (2, random_text(1, 89)),
            (3, random_text(2, 104)),
            (4, random_text(2, 88)),
        ),
        *(
            (5, random_text(3, 30)),
            (5, random_text(3, 30)),
            (5, random_text(4, 20)),
            (6, random_text(4, 20)),
        ),
        (None, random_text(3, 30)),
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(table(spark, rows), SimilarityConfig(0.85)).drop("text")
    )
    assert actual == [
        *((1, 100, 1, True), (2, 85, 1, False), (3, 100, 3, True), (4, 84, 4, True)),
        *((5, 16, 5, True), (5, 26, 5, True), (5, 26, 5, True), (6, 16, 5, False)),
        (None, None, None, True),
    ]


def test_drops_near_duplicates_and_exact_duplicate_rows(spark):
    expected_rows = [
        (1, random_text(1, 100)),
        (3, random_text(3, 30)),
        (3, random_text(4, 30)),
        (4, None),
        (5, ""),
    ]
    expected_rows += [(None, random_text(3, 30))] * 2
    duplicate_rows = (
        [expected_rows[0]] * 500 + [expected_rows[1]] + [(2, random_text(1, 99))] * 2
    )
    docs = table(
        spark,
        expected_rows + duplicate_rows,
        "doc_id bigint, text string, is_first int, variant int",
    )
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, None, None) for row in expected_rows]
    )


def test_minhash_collisions_follow_binomial_miss_rate_model():
    hasher = MinHasher(SimilarityConfig())
    z_scores = []
    for seed in range(600):
        texts = random_text(seed, 200), replace_random_words(
            random_text(seed, 200), 4, seed
        )
        left, right = map(shingle_set, texts)
        jaccard = len(left & right) / len(left | right)
        left_sig, right_sig = (
            hasher.signature(hasher.shingles(text.encode())) for text in texts
        )
        z_scores.append(
            (np.sum(left_sig == right_sig) - 128 * jaccard)
            / np.sqrt(128 * jaccard * (1 - jaccard))
        )
    assert abs(np.mean(z_scores)) < 0.15 and 0.85 < np.std(z_scores) < 1.15


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(0), SimilarityConfig(0.3, n_coordinates=8)]
)
def test_rejects_configs_with_insufficient_recall(similarity):
    with pytest.raises(ValueError):
        similarity.min_collisions()


def test_documents_sharing_only_a_template_are_not_candidate_pairs(spark):
    template = random_text(0, 104)
    texts = [f"{template} {random_text(seed, 12)}" for seed in range(1, 200)]
    texts += [f"{texts[0]} more", template]
    rows = [
        ("all", i, 0, is_probe, text.encode())
        for i, text in enumerate(texts)
        for is_probe in ([False] if text == template else [False, True])
    ]
    schema = "group string, doc_id long, variant int, is_probe boolean, text binary"
    split_df = split_by_first_shared_shingle(
        table(spark, rows, schema), MinHasher(SimilarityConfig(0.85))
    )
    probes_df = split_df.filter("is_probe").select("group", "doc_id")
    targets_df = split_df.filter("NOT is_probe").select("group", "doc_id")
    candidate_pairs = {
        (a, b) for _, a, b in probes_df.join(targets_df, "group").collect() if a != b
    }
    assert candidate_pairs == {(0, 199), (199, 0), *((i, 200) for i in range(200))}
