"""Detect toxic passages as maximal scoring segments.

Each word is scored by its log-odds in toxic versus clean text, smoothed with a Dirichlet prior
based on the pooled word frequencies. A word that is not significantly more common in toxic text
falls back to its stem, which catches rare inflections, and then to a small negative background
score. A passage is a maximal scoring segment, so surrounding clean text does not dilute it. An
extreme-value distribution gives the probability of such a score arising by chance in a text of that
length, and converts a document's passages into one calibrated score.
"""

import math
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import to_byte_buffer, find_run_starts
from kerbline.llm.corpus import (
    Columns,
    sample_labelled_docs,
    map_chunks,
    apply_text_udf,
    settle,
    select_texts,
)
from kerbline.llm.dart_sketch import build_shingle_sets, compute_signatures
from kerbline.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from kerbline.llm.words import TokenizedTexts, tokenize_alphanumeric

_RESULT_SCHEMA = """score double, log_odds double, n_words long,
    passages array<struct<begin: int, end: int, log_odds: double, e_value: double>>"""

# Examples are counted by label and by whether they are held out for calibration.
_COUNT_COLUMNS = ["clean", "toxic", "clean_aside", "toxic_aside"]

# Longer words are stemmed by truncating them to this length and appending the marker.
_STEM_LENGTH = 5
_STEM_MARKER = "*"

# Shingles sampled per example. An example is a duplicate if lower ids share over a quarter of them.
_SAMPLED_SHINGLES = 16


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of lower-cased words and stems, an out-of-vocabulary score and a score distribution."""

    words: pa.Array
    log_odds: np.ndarray
    background: float
    law: ExtremeValueLaw

    def scan(self, texts: pa.Array, max_e_value: float) -> Columns:
        words = tokenize_alphanumeric(texts)
        lookups = (pc.index_in(form, self.words) for form in _lowercase_and_stem(words))
        vocab_indices = pc.coalesce(*lookups).fill_null(-1).to_numpy()
        positions = np.flatnonzero((vocab_indices >= 0)[words.codes])
        scores = self.log_odds[vocab_indices[words.codes[positions]]]
        hit_bounds = np.searchsorted(positions, words.bounds)
        counts = words.counts
        data, byte_bounds = to_byte_buffer(texts)
        doc_log_odds = np.zeros(len(texts))
        passages = [[]] * len(texts)
        for text_index in np.flatnonzero(np.diff(hit_bounds)):
            hit_slice = slice(*hit_bounds[text_index : text_index + 2])
            segments = self._segments(positions[hit_slice], scores[hit_slice])
            first_words, last_words, lows, highs = map(np.array, zip(*segments))
            doc_log_odds[text_index] = np.logaddexp.reduce(highs - lows)
            byte_offsets = np.column_stack(
                (words.begins[first_words], words.ends[last_words])
            ).reshape(-1)
            char_offsets = _character_offsets(
                data, [byte_bounds[text_index], *byte_offsets]
            )
            e_values = self.law.expected(highs - lows, counts[text_index])
            candidates = zip(
                char_offsets[::2], char_offsets[1::2], highs - lows, e_values
            )
            passages[text_index] = [
                passage for passage in candidates if passage[-1] <= max_e_value
            ]
        score = np.where(doc_log_odds > 0, self.law.confidence(doc_log_odds, counts), 0)
        return {
            "score": score,
            "log_odds": doc_log_odds,
            "n_words": counts,
            "passages": passages,
        }

    def _segments(self, positions: np.ndarray, scores: np.ndarray) -> list[Segment]:
        background_counts = positions - positions[0] - np.arange(len(positions))
        highs = scores.cumsum() + background_counts * self.background
        columns = positions, positions, highs - scores, highs
        return find_maximal_segments(
            map(Segment, *(column.tolist() for column in columns))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 100_000,
    max_words: int = 100_000,
    prior_share: float = 0.01,
    min_log_odds: float = 1.0,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``doc_id`` and a ``toxic`` flag in ``labels``.

    Each word is counted once per example. Exact and near duplicates count as one example, since
    every rare word in them would otherwise look toxic. Null labels are ignored, and conflicting
    labels resolve to toxic. Without examples of both classes, the model detects nothing.

    Args:
        max_examples: Maximum number of labelled rows to sample.
        max_words: Maximum vocabulary size. The most significant words are kept.
        prior_share: Weight of the Dirichlet prior, relative to the counts.
        min_log_odds: Words below this threshold, such as topic words, are treated as background.
    """
    examples = _deduplicate_examples(
        settle(sample_labelled_docs(docs, labels, "toxic", max_examples))
    )
    is_holdout = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    schema = ", ".join(["word string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    counts = settle(
        map_chunks(examples.withColumn("aside", is_holdout), _count_words, schema)
        .filter(F.isnotnull("word"))
        .groupBy("word")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )
    params = prior_share, min_log_odds, max_words
    initial_model = _build_uncalibrated_model(counts, *params)
    # At most one row per holdout example, so max_examples bounds the rows collected to the driver.
    holdout_scores = (
        examples.filter(is_holdout)
        .select(
            "doc_id",
            "label",
            toxicity_column(F.col("text"), initial_model).alias("found"),
        )
        .groupBy("doc_id", "label")
        .agg(
            F.max("found.log_odds").alias("log_odds"),
            F.max("found.n_words").alias("n_words"),
        )
        .filter(F.col("log_odds") > 0)
        .select("log_odds", "n_words", "label")
        .toArrow()
    )
    total_counts = {
        name: F.col(name) + F.col(f"{name}_aside") for name in ("clean", "toxic")
    }
    model = _build_uncalibrated_model(counts.withColumns(total_counts), *params)
    return replace(
        model,
        law=model.law.calibrated(
            *(column.to_numpy() for column in holdout_scores.columns)
        ),
    )


def toxicity_column(
    text: Column, model: ToxicityModel, max_e_value: float = math.log(2)
) -> Column:
    """Return a struct of ``score`` (0 to 1), pooled ``log_odds``, ``n_words`` and ``passages``.

    Each passage covers the zero-based character range ``[begin, end)``. Only passages with an
    ``e_value`` of at most ``max_e_value`` are included. The default keeps those that would score at
    least 0.5 on their own.
    """
    return apply_text_udf(
        text, lambda texts: model.scan(texts, max_e_value), _RESULT_SCHEMA
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row and return ``doc_id`` with the fields of ``toxicity_column``.

    Null and empty texts score 0, long texts are scanned in full, and duplicate rows get the same
    score. Tied passages are all included, and none contains a span that adds nothing to its score.
    Rows with a null id are dropped, extra columns are ignored, and empty input gives an empty result.
    """
    scored = select_texts(docs).select(
        "doc_id", toxicity_column(F.col("text"), model).alias("found")
    )
    return scored.select("doc_id", "found.*")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    def sample_shingles(texts: pa.Array) -> Columns:
        return {
            "darts": compute_signatures(
                build_shingle_sets(texts, 5), _SAMPLED_SHINGLES
            ).tolist()
        }

    signature = apply_text_udf(F.col("text"), sample_shingles, "darts array<long>")[
        "darts"
    ]
    retained_ids = settle(
        examples.select(
            "doc_id", "label", F.posexplode_outer(signature).alias("coordinate", "dart")
        )
        .groupBy("label", "coordinate", "dart")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") >= 0.75 * _SAMPLED_SHINGLES)
    )
    # Safe to broadcast because the number of ids is bounded by the sample size.
    return examples.join(F.broadcast(retained_ids), "doc_id", "left_semi")


def _lowercase_and_stem(words: TokenizedTexts) -> list[pa.Array]:
    """Return the lower-cased form and stem of each distinct word. Short words have a null stem."""
    lowercased = words.lower_cased()
    stems = pc.utf8_replace_slice(lowercased, _STEM_LENGTH, 2**31, _STEM_MARKER)
    return [
        lowercased,
        pc.if_else(pc.greater(pc.utf8_length(lowercased), _STEM_LENGTH), stems, None),
    ]


def _count_words(rows: pa.RecordBatch) -> Columns:
    words = tokenize_alphanumeric(rows["text"])
    forms = pa.concat_arrays(_lowercase_and_stem(words)).dictionary_encode(
        null_encoding="encode"
    )
    vocab_size = len(forms.dictionary)
    codes = (
        forms.indices.to_numpy()
        .astype(np.int64)
        .reshape(2, -1)
        .take(words.codes, axis=1)
    )
    occurrences = np.sort(
        codes * len(rows) + np.repeat(np.arange(len(rows)), words.counts), axis=None
    )
    codes, text_indices = np.divmod(
        occurrences[find_run_starts(occurrences)], len(rows)
    )
    column_indices = np.asarray(rows["label"]) + 2 * np.asarray(rows["aside"])
    counts = np.bincount(
        column_indices[text_indices] * vocab_size + codes,
        minlength=len(_COUNT_COLUMNS) * vocab_size,
    )
    return {
        "word": forms.dictionary,
        **dict(zip(_COUNT_COLUMNS, counts.reshape(len(_COUNT_COLUMNS), vocab_size))),
    }


def _build_uncalibrated_model(
    counts: DataFrame, prior_share: float, min_log_odds: float, max_words: int
) -> ToxicityModel:
    """Build a model from the ``toxic`` and ``clean`` counts with its theoretical score distribution."""
    whole_words = counts.filter(~F.col("word").endswith(_STEM_MARKER))
    n_toxic, n_clean, n_words = whole_words.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel(
            pa.array([], pa.string()), np.zeros(0), 0.0, ExtremeValueLaw(0.0)
        )
    pooled_rate = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    # The prior is proportional to the pooled frequencies, plus a pseudocount of one per word.
    prior = prior_share * pooled_rate + 1 / (n_toxic + n_clean)
    prior_mass = prior_share + n_words / (n_toxic + n_clean)

    def smoothed_rate(name: str, total: int) -> Column:
        return (F.col(name) / total + prior) / (1 + prior_mass)

    def log_likelihood_ratio(name: str, total: int) -> Column:
        observed = F.col(name)
        return F.when(
            observed > 0, observed * F.ln(observed / total / pooled_rate)
        ).otherwise(0)

    word_stats = counts.select(
        "word",
        smoothed_rate("toxic", n_toxic).alias("in_toxic"),
        smoothed_rate("clean", n_clean).alias("in_clean"),
        (
            log_likelihood_ratio("toxic", n_toxic)
            + log_likelihood_ratio("clean", n_clean)
        ).alias("surprise"),
    )
    # Likelihood-ratio test with a threshold that allows about one false positive across all words.
    significant_words = (
        word_stats.filter(F.col("surprise") >= math.log(n_words))
        .filter(F.col("in_toxic") > F.col("in_clean") * math.exp(max(min_log_odds, 0)))
        .orderBy(F.desc("surprise"), "word")
        .limit(max_words)
        .toArrow()
    )
    words = significant_words["word"].combine_chunks()
    rates = np.column_stack(
        (significant_words["in_toxic"], significant_words["in_clean"])
    )
    # Words and stems mostly cover the same text, so take the larger total to avoid double counting.
    is_stem = np.asarray(pc.ends_with(words, _STEM_MARKER))
    toxic_mass, clean_mass = max(
        tuple(rates[mask].sum(axis=0)) for mask in (is_stem, ~is_stem)
    )
    # Log-odds scores have a decay rate of 1. For rare, high scores, K is about their rate in toxic text.
    distribution = ExtremeValueLaw(math.log(toxic_mass or 1))
    background = math.log((1 - toxic_mass) / (1 - clean_mass))
    return ToxicityModel(
        words, np.log(rates[:, 0] / rates[:, 1]), background, distribution
    )


def _character_offsets(data: np.ndarray, byte_offsets: list[int]) -> list[int]:
    """Convert ascending ``byte_offsets[1:]`` to character offsets relative to ``byte_offsets[0]``."""
    spans = (data[begin:end] for begin, end in pairwise(byte_offsets))
    return list(accumulate(np.count_nonzero(span & 0xC0 != 0x80) for span in spans))
