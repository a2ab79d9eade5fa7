import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from kerbline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    collect_by_doc_id,
    corpus,
    make_labels,
    random_words,
    spaced,
    with_clashing_columns,
)

# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grumbo", "snarfle", "blärg"]
NEUTRAL_WORDS = random_words("vocabulary", 400)


def find_segments_recursively(scores, offset=0):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(start, stop) for stop in range(len(scores) + 1) for start in range(stop)]
    best = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    start, stop = best
    if sum(scores[start:stop]) <= 0:
        return []
    segment = (offset + start, offset + stop - 1, sum(scores[start:stop]))
    left = find_segments_recursively(scores[:start], offset)
    right = find_segments_recursively(scores[stop:], offset + stop)
    return [*left, segment, *right]


def sample_neutral_words(seed, n_words):
    return random.Random(seed).choices(NEUTRAL_WORDS, k=n_words)


@pytest.fixture(scope="module")
def examples(spark):
    """Return docs and labels: 20% toxic, plus 200 toxic near-duplicates with a rare benign word."""
    rng, rows = random.Random(5), []
    for doc_id in range(500):
        words = sample_neutral_words(doc_id, 60) + rng.choices(
            TOXIC_WORDS, k=3 * (doc_id % 5 == 0)
        )
        rows.append(
            (doc_id, spaced(rng.sample(words, len(words))), int(doc_id % 5 == 0))
        )
    shared_words = [*sample_neutral_words("copied", 90), "harmless", *TOXIC_WORDS]
    rows += [
        (doc_id, spaced(shared_words, sample_neutral_words(doc_id, 2)), 1)
        for doc_id in range(500, 700)
    ]
    labels = make_labels(spark, "toxic", [(doc_id, toxic) for doc_id, _, toxic in rows])
    return corpus(spark, [row[:2] for row in rows]), labels


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity(*examples)


@given(st.lists(st.integers(-4, 3), max_size=25))
@settings(max_examples=500)
def test_finds_all_maximal_segments(scores):
    prefix_sums = list(accumulate(scores, initial=0))
    positive_segments = [
        Segment(i, i, *prefix_sums[i : i + 2])
        for i, score in enumerate(scores)
        if score > 0
    ]
    actual = [
        (seg.first, seg.last, seg.score)
        for seg in find_maximal_segments(positive_segments)
    ]
    assert actual == find_segments_recursively(scores)


def test_calibration_recovers_true_distribution():
    rng = np.random.default_rng(0)
    true_dist = ExtremeValueLaw(log_k=-2.0, decay=0.5)
    scores = rng.uniform(0, 20, 4000)
    lengths = rng.integers(10, 2000, 4000)
    probabilities = true_dist.confidence(scores, lengths)
    fitted = ExtremeValueLaw(-4.0).calibrated(
        scores, lengths, rng.random(4000) < probabilities
    )
    assert fitted.confidence(scores, lengths) == pytest.approx(probabilities, abs=0.08)


def test_learns_only_toxic_words_despite_near_duplicates(model):
    assert sorted(model.words.to_pylist()) == sorted([*TOXIC_WORDS, "grumb*", "snarf*"])
    assert model.background < 0 < model.log_odds.min()


def test_finds_all_toxic_passages_in_long_clean_text(spark, model):
    passages = ["Grumbo, you snarfle! BLÄRG", "blärg grumbo and snarfle"]
    filler = spaced(sample_neutral_words(1, 20_000), ["é"])
    texts = [
        f"{filler} {passages[0]}. {filler} {passages[1]}",
        filler,
        "snarfling grumbos",
    ]
    scored = collect_by_doc_id(
        score_toxicity(corpus(spark, list(enumerate(texts))), model)
    )
    assert [
        texts[0][passage.begin : passage.end] for passage in scored[0].passages
    ] == passages
    assert scored[0].log_odds > max(passage.log_odds for passage in scored[0].passages)
    assert scored[0].score > 0.5 and scored[1].score == 0 and scored[2].score > 0.5


def test_same_passage_scores_lower_in_longer_text(spark, model):
    rows = [
        (n, spaced(sample_neutral_words(n, n), TOXIC_WORDS[:1])) for n in (10, 10_000)
    ]
    scored = collect_by_doc_id(score_toxicity(corpus(spark, rows), model))
    assert 1 > scored[10].score > scored[10_000].score


def test_fit_respects_max_words_and_max_examples(examples):
    assert len(fit_toxicity(*examples, max_words=2).words) == 2
    assert len(fit_toxicity(*examples, max_examples=4).words) == 0


def test_edge_case_rows(odd_corpus, odd, empty_corpus, model):
    result_df = score_toxicity(odd_corpus, model).select("doc_id", "score", "passages")
    assert sorted(result_df.collect()) == [(doc_id, 0, []) for doc_id, _ in odd]
    assert score_toxicity(empty_corpus, model).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, 1), (2, None), (3, 0), (3, 0), (4, 0)]]
)
def test_uninformative_labels_yield_zero_scores(spark, odd_corpus, labels):
    model = fit_toxicity(
        odd_corpus, with_clashing_columns(make_labels(spark, "toxic", labels))
    )
    assert score_toxicity(odd_corpus, model).filter("score = 0").count() == 9
