import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm.exact_dedup import find_exact_duplicates, drop_exact_duplicates
from kerbline.llm.radix_trie import RadixTrie
from tests.llm.corpora import corpus


def reference_dedup(rows, choose=min, normalise=bytes):
    groups, expected = defaultdict(list), []
    for doc_id, text in rows:
        groups[normalise(text.encode())].append(doc_id)
    for text, ids in groups.items():
        keep_id = choose(ids)
        digest = hashlib.sha256(text).hexdigest()
        for i, doc_id in enumerate(ids):
            expected.append(
                (doc_id, keep_id, len(ids), i == ids.index(keep_id), digest)
            )
    return sorted(expected)


@given(st.lists(st.text("ab", max_size=7).map(str.encode), max_size=40))
def test_trie_grouping_matches_dict(keys):
    trie, ids_by_key = RadixTrie(), defaultdict(list)
    for i, key in enumerate(keys):
        trie.insert(key, -i, rows=2)
        ids_by_key[key].append(-i)
    actual = [
        (key, group.smallest, group.holders, group.rows) for key, group in trie.spill()
    ]
    expected = [(key, min(ids), ids, 2 * len(ids)) for key, ids in ids_by_key.items()]
    assert sorted(actual) == sorted(expected)
    assert trie.footprint == 0 and not list(trie.spill())


def test_trie_stores_common_prefix_once():
    trie = RadixTrie()
    for suffix in range(100):
        trie.insert(bytes(100_000) + bytes([suffix]), suffix)
    assert 100_000 < trie.footprint < 200_000


@pytest.mark.parametrize("trie_bytes", [0, 10**7])
@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_do_not_depend_on_spilling(spark, trie_bytes, keep, choose):
    rng = random.Random(1)
    rows = [
        (n - 200, "".join(rng.choices("aAéÉ ", k=rng.randrange(4)))) for n in range(400)
    ]
    rows += [(n, "A third of all rows") for n in range(1000, 1200)]
    docs = corpus(spark, rows, partitions=7)
    result_df = find_exact_duplicates(
        docs, keep=keep, fold_ascii_case=True, trie_bytes=trie_bytes
    )
    assert sorted(result_df.collect()) == reference_dedup(rows, choose, bytes.lower)


def test_case_sensitive_by_default(spark):
    assert (
        find_exact_duplicates(corpus(spark, [(1, "a"), (2, "A")]))
        .filter("kept")
        .count()
        == 2
    )


def test_non_ascii_case_variants_with_same_id_are_not_merged(spark):
    rows = [(1, "é"), (1, "É"), (2, "é"), (3, "É"), (4, "É")]
    result_df = find_exact_duplicates(
        corpus(spark, rows, partitions=1), fold_ascii_case=True
    )
    assert sorted(result_df.collect()) == reference_dedup(rows)


def test_edge_case_rows(odd_corpus, odd, empty_corpus):
    assert sorted(find_exact_duplicates(odd_corpus).collect()) == reference_dedup(odd)
    assert find_exact_duplicates(empty_corpus).collect() == []


def test_keeps_one_row_per_distinct_text_with_duplicate_ids(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(12), "".join(rng.choices("aAbéÉ", k=2))) for _ in range(120)]
    rows += [(3, None), (3, ""), (40, "alone"), (41, "twice"), (41, "twice")]
    docs = corpus(spark, rows)
    deduped = drop_exact_duplicates(
        docs, keep="largest", fold_ascii_case=True
    ).collect()
    normalised = [((text or "").encode().lower(), doc_id) for doc_id, text in rows]
    actual = [((text or "").encode().lower(), doc_id) for doc_id, text in deduped]
    assert sorted(actual) == list(dict(sorted(normalised)).items())
    assert set(deduped) <= set(rows)


def test_rejects_unknown_keep_strategy(empty_corpus):
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(empty_corpus, keep="first")
