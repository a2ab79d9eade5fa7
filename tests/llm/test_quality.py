import math
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm.quality import score_quality, url_host, url_path
from kerbline.llm.quality_classifier import fit_quality_classifier
from tests.llm.corpora import corpus, make_labels, random_words, with_clashing_columns

# Stub classifier that parses each text as its log-odds.
PASSTHROUGH_MODEL = SimpleNamespace(
    base_rate=0.5, log_odds=lambda texts: texts.cast(pa.float64())
)
GOOD, BAD, UNSURE = "9", "-9", "0"


def score_pages(spark, pages):
    """Score ``(url, text)`` pairs and return the result rows in input order."""
    urls, texts = zip(*pages)
    docs = corpus(spark, list(enumerate(texts)), url=urls)
    site_cols = {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    return sorted(score_quality(docs, PASSTHROUGH_MODEL, **site_cols).collect())


def make_synthetic_text(doc_id):
    """Generate sentences for even IDs and one of several kinds of junk text for odd IDs."""
    words = random_words(doc_id, random.Random(doc_id).randint(20, 200))
    if doc_id % 2 == 0:
        return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))
    junk = [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * len(words)]
    return junk[doc_id % 3]


def test_classifier_separates_held_out_junk_from_prose(spark):
    docs = corpus(
        spark, [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(100)]
    )
    labels = make_labels(
        spark, "quality", [(doc_id, 1 - doc_id % 2) for doc_id in range(100)]
    )
    classifier = fit_quality_classifier(docs, labels)
    log_odds = classifier.log_odds(
        pa.array([make_synthetic_text(doc_id) for doc_id in range(100, 200)])
    )
    assert (log_odds[::2] > 0).all() and (log_odds[1::2] < 0).all()


@pytest.mark.parametrize("session", ["spark", "slicing_spark"])
def test_site_prior_shifts_uncertain_scores_according_to_sample_size(request, session):
    texts_by_url = {
        "https://www.Good.example/a/": [GOOD] * 38 + [BAD] * 2,
        "http://spam.example/a/": [GOOD] * 2 + [BAD] * 38,
        "http://small.example/a/": [BAD],
        "http://mixed.example/docs/": [GOOD] * 19 + [BAD],
        "http://mixed.example/ads/": [GOOD] + [BAD] * 19,
    }
    probe_urls = ["http://good.example:80/a/x?q=1", *list(texts_by_url)[1:]]
    probe_urls += ["http://mixed.example/new/", None]
    pages = [(url, UNSURE) for url in probe_urls] + [("http://spam.example/a/", GOOD)]
    pages += [(url, text) for url, texts in texts_by_url.items() for text in texts]
    scored = score_pages(request.getfixturevalue(session), pages)
    good, spam, small, docs, ads, new_path, no_host, good_on_spam = (
        row.score for row in scored[:8]
    )
    assert spam < 0.15 < small < 0.45 and good > 0.85
    assert ads < 0.25 and docs > 0.75
    assert [new_path, no_host] == pytest.approx([0.5, 0.5], abs=0.02)
    assert good_on_spam > 0.99


def test_prior_strength_is_estimated_from_between_host_variance(spark):
    rng, strength, pages = random.Random(8), 6, []
    for host in range(600):
        good_rate = rng.betavariate(strength / 2, strength / 2)
        texts = rng.choices([GOOD, BAD], [good_rate, 1 - good_rate], k=12)
        pages += [(f"http://h{host}.example/", text) for text in texts]
    probe = score_pages(spark, [("http://probe.example/", GOOD)] * 7 + pages)[0]
    assert probe.host_prior == pytest.approx(
        (6 + strength / 2) / (6 + strength), abs=0.03
    )


def test_priors_of_identical_hosts_shrink_to_global_rate(spark):
    pages = [
        (f"http://h{host}.example/", text)
        for host in range(30)
        for text in [GOOD, BAD] * 3
    ]
    assert all(
        math.isclose(row.path_prior, 0.5, abs_tol=0.01)
        for row in score_pages(spark, pages)
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, 0), (2, None), (3, 0), (3, 1), (5, 1)]]
)
def test_edge_case_rows(spark, odd_corpus, odd, empty_corpus, labels):
    classifier = fit_quality_classifier(
        odd_corpus, with_clashing_columns(make_labels(spark, "quality", labels))
    )
    site_cols = {
        "host": F.when(F.col("doc_id") > 2, F.col("host")),
        "path": F.lit(None),
    }
    scored = sorted(score_quality(odd_corpus, classifier, **site_cols).collect())
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in odd]
    assert all(0 <= probability <= 1 for row in scored for probability in row[1:])
    null_text, empty_text, _, original, duplicate, *_ = scored
    assert null_text[1:] == empty_text[1:] and original == duplicate
    assert empty_text.score < 0.5 < original.score if labels else original.score == 0.5
    assert score_quality(empty_corpus, classifier, **site_cols).collect() == []
