import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbline.llm.language import LanguageModel, fit_language_model, identify_languages
from kerbline.llm.lattice import Vocabulary
from tests.llm.corpora import collect_by_doc_id, corpus

TOKENS = [
    b"a",
    b"b",
    b" ",
    b"\xc3",
    b"\xa9",
    b"ab",
    b"ba",
    b"abab",
    b" a",
    b"  ",
    "é".encode(),
]
SMALL_VOCABULARY = Vocabulary(TOKENS)
TOKEN_PROBABILITIES = (
    np.random.default_rng(0).dirichlet(np.ones(SMALL_VOCABULARY.size), size=2).T
)

# Synthetic languages with identical letter frequencies that differ only in letter order.
SYLLABLES = {"xx": ["ab", "abab", "é"], "yy": ["ba", "bbaa", "é"]}


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefixes = [
        (token_id, token)
        for token_id, token in enumerate(TOKENS)
        if data.startswith(token)
    ]
    return [
        [token_id, *rest]
        for token_id, token in prefixes
        for rest in enumerate_segmentations(data[len(token) :])
    ]


def make_multilingual_corpus(spark, doc_ids):
    langs = [list(SYLLABLES)[doc_id % 2] for doc_id in doc_ids]
    words = (
        random.Random(n).choices(SYLLABLES[lang], k=12)
        for n, lang in zip(doc_ids, langs)
    )
    texts = map(" ".join, words)
    return corpus(spark, list(zip(doc_ids, texts)), lang=langs)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_multilingual_corpus(spark, range(60)), SMALL_VOCABULARY
    )


@given(st.lists(st.text("ab é", max_size=10), min_size=1, max_size=4))
@settings(deadline=None)
def test_likelihood_sums_over_all_segmentations(texts):
    model = LanguageModel(
        SMALL_VOCABULARY, ["xx", "yy"], np.zeros(2), np.log(TOKEN_PROBABILITIES)
    )
    likelihoods = [
        sum(
            TOKEN_PROBABILITIES[seg].prod(axis=0)
            for seg in enumerate_segmentations(t.encode())
        )
        for t in texts
    ]
    assert model.log_likelihoods(pa.array(texts)) == pytest.approx(np.log(likelihoods))


@given(st.text("ab é", min_size=1, max_size=10).map(str.encode))
@settings(deadline=None)
def test_expected_token_counts_are_weighted_over_all_segmentations(data):
    lattice = SMALL_VOCABULARY.lattice(pa.array([data]))
    segmentations = enumerate_segmentations(data)
    posteriors = lattice.posteriors(np.log(TOKEN_PROBABILITIES[lattice.pieces, 0]))
    counts = [
        np.bincount(seg, minlength=SMALL_VOCABULARY.size) for seg in segmentations
    ]
    expected = np.average(
        counts,
        axis=0,
        weights=[TOKEN_PROBABILITIES[seg, 0].prod() for seg in segmentations],
    )
    assert np.bincount(
        lattice.pieces, posteriors, SMALL_VOCABULARY.size
    ) == pytest.approx(expected)


def test_very_long_word_does_not_underflow(model):
    (scores,) = model.log_likelihoods(pa.array(["ab" * 5000]))
    assert -math.inf < scores[1] < scores[0] < 0


def test_each_iteration_increases_training_likelihood(spark):
    docs = make_multilingual_corpus(spark, range(0, 40, 2))
    texts = docs.toArrow()["text"].combine_chunks()
    log_likelihoods = [
        fit_language_model(docs, SMALL_VOCABULARY, iterations=n)
        .log_likelihoods(texts)
        .sum()
        for n in range(3)
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2]


def test_identifies_language_of_held_out_documents_from_text_only(spark, model):
    held_out_df = make_multilingual_corpus(spark, range(100, 140)).select(
        "doc_id", F.upper("text").alias("text")
    )
    for doc_id, row in collect_by_doc_id(
        identify_languages(held_out_df, model)
    ).items():
        assert row.lang_pred == list(SYLLABLES)[doc_id % 2] and 0.99 < row.score <= 1


def test_ties_break_alphabetically_and_texts_without_letters_are_undetermined(spark):
    rows = [(1, "ab"), (2, "ab"), (3, "12 - 3!"), (4, None), (5, "ba")]
    docs = corpus(spark, rows, lang=["yy", "xx", "zz", "zz", None])
    result_df = identify_languages(docs, fit_language_model(docs, SMALL_VOCABULARY))
    assert [row[1:] for row in sorted(result_df.collect())] == [
        ("xx", 0.5),
        ("xx", 0.5),
        ("und", 0),
        ("und", 0),
        ("xx", 0.5),
    ]
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(docs, SMALL_VOCABULARY, max_languages=1)


def test_edge_case_rows(odd_corpus, odd, empty_corpus):
    model = fit_language_model(
        odd_corpus.withColumn("lang", F.lit("xx")), SMALL_VOCABULARY, iterations=1
    )
    assert sorted(identify_languages(odd_corpus, model).collect()) == [
        (doc_id, "xx", 1) if text.strip() else (doc_id, "und", 0)
        for doc_id, text in odd
    ]
    assert identify_languages(empty_corpus, model).collect() == []
    empty_model = fit_language_model(
        empty_corpus.withColumn("lang", F.lit("xx")), SMALL_VOCABULARY
    )
    assert identify_languages(odd_corpus, empty_model).filter(
        "lang_pred = 'und'"
    ).count() == len(odd)
