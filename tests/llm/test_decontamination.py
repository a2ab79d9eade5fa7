import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.decontamination import (
    find_benchmark_overlaps,
    summarize_contamination,
)
from kerbline.llm.string_tiling import RollingHashes, find_greedy_tiles
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    random_words,
    spaced,
    with_clashing_columns,
)

TOKENS = st.lists(st.integers(0, 2), max_size=40)


def brute_force_matches(pattern, text, min_match):
    pattern = [*pattern, "end of pattern"]
    text = [*text, "end of text"]
    tiles = []
    while True:
        longest = (0, 0, 0)
        for start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                while pattern[start + length] == text[text_start + length]:
                    length += 1
                if length > longest[2]:
                    longest = start, text_start, length
        start, text_start, length = longest
        if length < min_match:
            return tiles
        tiles.append(longest)
        pattern[start : start + length] = ["marked in pattern"] * length
        text[text_start : text_start + length] = ["marked in text"] * length


def make_benchmark(spark, rows):
    return with_clashing_columns(
        corpus(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


@given(TOKENS, TOKENS, st.integers(1, 5))
@settings(max_examples=500, deadline=None)
def test_greedy_tiling_matches_brute_force(pattern, text, min_match):
    hashes = (RollingHashes(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert find_greedy_tiles(*hashes, min_match) == brute_force_matches(
        pattern, text, min_match
    )


def test_detects_reordered_and_reformatted_items(spark):
    item = random_words("item", 40)
    filler = random_words("filler", 300)
    docs = corpus(
        spark,
        [
            (1, spaced(filler, item, filler)),
            (2, spaced(item[30:], ["so"], item[10:30], filler, item[:10])),
            (3, ",\n".join(item).upper()),
            (4, spaced(item[:20])),
            (5, spaced(item[:19], item[:19], item[:19])),
            (6, spaced(reversed(item))),
            (7, spaced(filler)),
        ],
    )
    overlaps = find_benchmark_overlaps(docs, make_benchmark(spark, [(9, spaced(item))]))
    assert collect_by_doc_id(overlaps)[2].tiles == [
        (0, 331, 10),
        (10, 11, 20),
        (30, 0, 10),
    ]
    summaries = collect_by_doc_id(summarize_contamination(docs, overlaps))
    assert [summaries[n].coverage for n in range(1, 8)] == [1, 1, 1, 0.5, 0, 0, 0]
    assert [n for n in range(1, 8) if summaries[n].contaminated] == [1, 2, 3, 4]


def test_finds_all_pairs_with_templates_salting_and_saturated_bitmap(
    slicing_spark, monkeypatch
):
    monkeypatch.setattr("kerbline.llm.decontamination._MOST_BITS", 64)
    monkeypatch.setattr("kerbline.llm.decontamination._ITEMS_PER_ROW", 3)
    rng = random.Random(4)
    template = random_words("template", 8)
    items = [template + random_words(n, rng.randint(3, 25)) for n in range(25)]

    def sample_excerpt():
        item = rng.choice(items[:6])
        return item[rng.randrange(len(item)) :][: rng.randint(4, 14)]

    texts = [
        template[: rng.choice([0, 6, 8])] + sample_excerpt() + sample_excerpt()
        for _ in range(60)
    ]
    expected = {
        (doc_id, item_id): sum(tile[2] for tile in brute_force_matches(item, text, 5))
        / len(item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    docs = corpus(slicing_spark, list(enumerate(map(spaced, texts))))
    benchmark = make_benchmark(slicing_spark, list(enumerate(map(spaced, items))))
    overlaps = find_benchmark_overlaps(docs, benchmark)
    assert sorted(overlaps.drop("tiles").collect()) == [
        (*pair, coverage) for pair, coverage in expected.items() if coverage >= 0.5
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark, odd_corpus, odd, empty_corpus):
    normal_text = dict(odd)[3]
    long_text_suffix = dict(odd)[5][-139:]
    items = [
        (None, long_text_suffix),
        (1, normal_text),
        (1, normal_text),
        (2, None),
        (3, ""),
        (4, "one text"),
    ]
    benchmark = make_benchmark(spark, items)
    overlaps = find_benchmark_overlaps(odd_corpus, benchmark)
    assert sorted(overlaps.drop("tiles").collect()) == [
        (3, 1, 1),
        (5, None, 1),
        (2**63 - 1, 1, 1),
    ]
    assert summarize_contamination(odd_corpus, overlaps).count() == len(odd)
    assert find_benchmark_overlaps(empty_corpus, benchmark).collect() == []
    assert find_benchmark_overlaps(odd_corpus, benchmark.limit(0)).collect() == []


def test_rejects_invalid_min_coverage(empty_corpus):
    with pytest.raises(ValueError, match="min_coverage"):
        find_benchmark_overlaps(empty_corpus, empty_corpus, min_coverage=0)
