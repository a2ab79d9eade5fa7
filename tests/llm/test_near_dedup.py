import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import near_dedup
from kerbline.llm.dart_sketch import (
    WeightedSets,
    build_shingle_sets,
    compute_signatures,
)
from kerbline.llm.near_dedup import find_near_duplicates
from tests.llm.corpora import collect_by_doc_id, corpus, random_words, spaced


def count_shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard_similarity(left, right):
    return (left & right).total() / (left | right).total()


def brute_force_clusters(rows):
    shingles = {doc_id: count_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if (
            clusters[left] != clusters[right]
            and jaccard_similarity(shingles[left], shingles[right]) >= 0.8
        ):
            low, high = sorted((clusters[left], clusters[right]))
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return clusters


def collect_cluster_ids(df):
    rows = collect_by_doc_id(df)
    assert all(row.kept == (row.class_id == doc_id) for doc_id, row in rows.items())
    return {doc_id: row.class_id for doc_id, row in rows.items()}


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return words


@pytest.fixture(scope="module")
def families():
    """Return edited copies, an edit chain, shared boilerplate, duplicates and unrelated texts."""
    rng, base, chain_words, boilerplate = (
        random.Random(2),
        random_words(1, 150),
        random_words(2, 120),
        random_words(3, 90),
    )
    texts = [base] + [
        apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(70)
    ]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(15)]
    texts += [
        boilerplate + random_words(100 + n, rng.randint(3, 90)) for n in range(50)
    ]
    texts += [[word.upper() for word in base]] * 40 + [
        random_words(200 + n, 30) for n in range(20)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(spaced, texts)))


def test_signature_match_rate_approximates_weighted_jaccard():
    elements = np.array([1, 2, 3, 1, 2, 4, 1], np.uint64)
    sets = WeightedSets(
        elements, np.array([1, 40, 3, 6, 21, 2, 1]), np.array([0, 3, 6, 7])
    )
    signatures = compute_signatures(sets, 8192)
    assert sets.similarities()[0].tolist() == [1, 22 / 51, 1 / 44]
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        [1, 22 / 51, 1 / 44], abs=0.02
    )


def test_signatures_do_not_depend_on_batching(families):
    texts = pa.array([text for _, text in families[:30]] + ["", "a b", "a " * 500])
    unbatched = [
        compute_signatures(build_shingle_sets(texts[n : n + 1], 5), 64)[0]
        for n in range(len(texts))
    ]
    assert (compute_signatures(build_shingle_sets(texts, 5), 64) == unbatched).all()


def test_similarities_are_exact(families, monkeypatch):
    monkeypatch.setattr("kerbline.llm.dart_sketch._COLUMNS_AT_ONCE", 7)
    texts = [text for _, text in families[:25]] + ["", " ", "a b", "a " * 9, "a " * 30]
    expected = [
        [
            jaccard_similarity(count_shingles(left), count_shingles(right))
            for left in texts
        ]
        for right in texts
    ]
    assert build_shingle_sets(pa.array(texts), 5).similarities().tolist() == expected


def test_clusters_match_brute_force(spark, families):
    assert collect_cluster_ids(
        find_near_duplicates(corpus(spark, families))
    ) == brute_force_clusters(families)


def test_splitting_canopies_into_blocks_preserves_clusters(slicing_spark, families):
    result_df = find_near_duplicates(corpus(slicing_spark, families), block_docs=8)
    assert collect_cluster_ids(result_df) == brute_force_clusters(families)


def test_texts_that_only_share_a_template_are_not_compared_across_blocks(spark):
    template = random_words("template", 100)
    shared_body = random_words("twin", 40)
    rows = [(n, spaced(template, random_words(n, 40))) for n in range(150)]
    rows += [
        (150, spaced(template, shared_body)),
        (151, spaced(template, shared_body, ["more"])),
    ]
    with patch.object(
        near_dedup, "_block_pairs", side_effect=near_dedup._block_pairs
    ) as spy:
        actual = collect_cluster_ids(
            find_near_duplicates(corpus(spark, rows), block_docs=8)
        )
    assert actual == {n: min(n, 150) for n in range(152)}
    assert {row.doc_id for row in spy.call_args.args[0].collect()} == {150, 151}


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = random_words("at", 104)
    below_threshold = random_words("below", 104)
    rows = list(
        enumerate(
            map(
                spaced,
                [
                    at_threshold,
                    at_threshold[:84],
                    below_threshold,
                    below_threshold[:83],
                ],
            )
        )
    )
    assert collect_cluster_ids(find_near_duplicates(corpus(spark, rows))) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_edge_case_rows(odd_corpus, odd, empty_corpus):
    assert collect_cluster_ids(
        find_near_duplicates(odd_corpus)
    ) == brute_force_clusters(odd)
    assert find_near_duplicates(empty_corpus).collect() == []
