"""Document quality scoring with hierarchical empirical Bayes.

Each host's rate of high-quality documents has a prior centred on the global rate, and each path's
on its host's. These rates are estimated by aggregating classifier scores over the whole corpus,
and their variance by the method of moments. A site with few documents is therefore shrunk towards
its parent, while a large site's estimate is dominated by its own data. The classifier's evidence
for a document then updates the leave-one-out prior of its path.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.corpus import apply_text_udf, settle, select_texts
from kerbline.llm.quality_classifier import QualityClassifier
from kerbline.operators.slices import skew_join

# Bounds on prior strength, expressed as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 1.0, 1000.0

# Cap each site's weight in the variance estimate so that the largest sites cannot dominate it.
_MAX_SITE_WEIGHT = 50

# Smooth priors away from 0 and 1 so that a document's own evidence can override its site prior.
_LOG_ODDS_EPSILON = 0.005


def url_host(url: Column) -> Column:
    """Return the lowercased host without a leading ``www.``, or null if the URL has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_path(url: Column) -> Column:
    """Return the first directory of the URL's path, or an empty string for a top-level page."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, *, host: Column, path: Column
) -> DataFrame:
    """Return ``doc_id``, ``text_score``, ``host_prior``, ``path_prior`` and ``score`` per row.

    The scores are probabilities of high quality given, respectively, the text alone, the host's
    other documents, the path's other documents, and all of these. A null host gets the global
    prior, and null paths and texts are treated as empty. Long texts are not truncated, duplicate
    rows are counted separately, and identical texts under one path get the same score. Rows with a
    null id are dropped, other columns are ignored, and empty input returns an empty result.

    Args:
        host: The document's site, such as ``url_host(col("url"))``.
        path: The section of that site, such as ``url_path(col("url"))``.
    """
    host = host.cast("string")
    path = F.coalesce(path.cast("string"), F.lit(""))
    site_key = F.when(host.isNotNull(), F.xxhash64(host, path))
    prediction = apply_text_udf(
        F.col("text"),
        lambda texts: {"log_odds": classifier.log_odds(texts)},
        "log_odds double",
    )
    scored_docs = settle(
        select_texts(docs, F.xxhash64(host).alias("host"), site_key.alias("site"))
        .withColumn("log_odds", prediction["log_odds"])
        .drop("text")
    ).withColumn("good", _sigmoid(F.col("log_odds")))
    text_score = F.col("good")
    n_docs, score_sum = scored_docs.agg(F.count("*"), F.sum(text_score)).first()
    global_prior = F.lit(((score_sum or 0) + classifier.base_rate) / (n_docs + 1))

    paths = settle(
        scored_docs.filter(F.isnotnull("site"))
        .groupBy("host", "site")
        .agg(
            _aggregate_stats(F.lit(1), text_score, text_score * text_score).alias(
                "on_path"
            )
        )
    )
    path_stats = F.col("on_path")
    host_stats = F.col("on_host")
    host_agg = _aggregate_stats(
        path_stats["n"], path_stats["good"], path_stats["squares"]
    )
    hosts = settle(paths.groupBy("host").agg(host_agg.alias("on_host")))
    sites = settle(skew_join(paths, hosts, "host", split_by=["site"]).drop("host"))
    host_strength = _estimate_prior_strength(hosts, host_stats, global_prior)
    path_strength = _estimate_prior_strength(
        sites, path_stats, _posterior_mean(host_stats, global_prior, host_strength)
    )

    def leave_one_out(stats: Column) -> Column:
        return F.struct(
            (stats["n"] - 1).alias("n"), (stats["good"] - text_score).alias("good")
        )

    host_prior = F.coalesce(
        _posterior_mean(leave_one_out(host_stats), global_prior, host_strength),
        global_prior,
    )
    path_prior = F.coalesce(
        _posterior_mean(leave_one_out(path_stats), host_prior, path_strength),
        global_prior,
    )
    log_likelihood_ratio = F.col("log_odds") - math.log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    return skew_join(scored_docs, sites, "site", "left", split_by=["doc_id"]).select(
        "doc_id",
        text_score.alias("text_score"),
        host_prior.alias("host_prior"),
        path_prior.alias("path_prior"),
        _sigmoid(log_likelihood_ratio + _log_odds(path_prior)).alias("score"),
    )


def _aggregate_stats(n: Column, scores: Column, squared_scores: Column) -> Column:
    return F.struct(
        F.sum(n).alias("n"),
        F.sum(scores).alias("good"),
        F.sum(squared_scores).alias("squares"),
    )


def _posterior_mean(stats: Column, prior_mean: Column, strength: float) -> Column:
    """Return the posterior mean of a group's rate under a beta prior centred on ``prior_mean``."""
    return (stats["good"] + strength * prior_mean) / (stats["n"] + strength)


def _estimate_prior_strength(
    groups: DataFrame, stats: Column, prior_mean: Column
) -> float:
    """Estimate a beta prior's strength from the within-group covariance of document scores."""
    n, score_sum = stats["n"], stats["good"]
    mean_pair_product = (score_sum * score_sum - stats["squares"]) / n / (n - 1)
    covariance = (
        mean_pair_product - 2 * prior_mean * score_sum / n + prior_mean * prior_mean
    )
    weight = F.least(n - 1, F.lit(_MAX_SITE_WEIGHT))
    moments = F.sum(weight * covariance), F.sum(weight * prior_mean * (1 - prior_mean))
    between_variance, total_variance = groups.filter(n > 1).agg(*moments).first()
    if not between_variance or between_variance < 0:
        return _STRONGEST
    return min(max(total_variance / between_variance - 1, _WEAKEST), _STRONGEST)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    return F.ln(
        (probability + _LOG_ODDS_EPSILON) / (1 - probability + _LOG_ODDS_EPSILON)
    )
