import random
import re

import pytest

from kerbline.llm.substring_dedup import find_repeated_passages, remove_passages
from tests.llm.corpora import corpus, random_words, spaced


def brute_force_dedup(rows, window_size):
    first_doc_by_window, expected = {}, []
    for doc_id, text in sorted(rows):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text), set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + window_size))
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append((doc_id, len(words), len(removed), deduped_text))
    return sorted(expected)


def remove_repeated_passages(docs, **kwargs):
    return sorted(
        remove_passages(docs, find_repeated_passages(docs, **kwargs)).collect()
    )


@pytest.mark.parametrize(("min_words", "anchor_words"), [(12, 4), (11, 1), (10, 10)])
def test_two_word_vocabulary_matches_brute_force_despite_shared_anchors(
    spark, min_words, anchor_words
):
    rng = random.Random(min_words)
    rows = [(n, " ".join(rng.choices("aé", k=rng.randrange(70)))) for n in range(60)]
    actual = remove_repeated_passages(
        corpus(spark, rows), min_words=min_words, anchor_words=anchor_words
    )
    assert actual == brute_force_dedup(rows, min_words)


def test_removes_shared_passages_with_salted_hot_keys(slicing_spark):
    rng = random.Random(3)
    sources = [random_words(n, 1500) for n in range(2)] + [["la"] * 200]

    def sample_passage():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([30, 49, 50, 51, 90, 700])]

    rows = [
        (
            n,
            rng.choice([" ", "\n\t"]).join(
                sample_passage() + sample_passage() + sample_passage()
            ),
        )
        for n in range(50)
    ]
    assert remove_repeated_passages(corpus(slicing_spark, rows)) == brute_force_dedup(
        rows, 50
    )


def test_passages_are_maximal_and_reference_source_document(spark):
    shared = random_words("shared", 120)
    rows = [
        (1, spaced(shared[40:85])),
        (2, spaced(random_words(2, 9), shared, random_words(3, 9), shared)),
        (
            3,
            spaced(
                random_words(4, 7),
                shared,
                random_words(5, 30),
                shared[:49],
                ["x"],
                shared[70:],
            ),
        ),
    ]
    passages = find_repeated_passages(corpus(spark, rows))
    assert sorted(passages.collect()) == [(3, 7, 120, 2), (3, 207, 50, 2)]


def test_edge_case_rows(odd_corpus, odd, empty_corpus):
    assert remove_repeated_passages(odd_corpus) == brute_force_dedup(odd, 50)
    assert remove_repeated_passages(empty_corpus) == []


def test_removes_passages_from_all_rows_with_same_id(spark):
    text = spaced(random_words(1, 60))
    assert remove_repeated_passages(
        corpus(spark, [(1, text), (1, "é"), (2, text), (2, "a b")])
    ) == [
        (1, 1, 0, "é"),
        (1, 60, 0, text),
        (2, 2, 2, ""),
        (2, 60, 60, ""),
    ]
