"""Language identification with unigram models that marginalize over all segmentations.

Each language has its own probability distribution over the subword pieces of a shared, fixed
vocabulary, learned by expectation maximisation (EM). A text's likelihood under a language is summed
over all possible segmentations, so no tokenizer's segmentation biases the result.

Training scans the corpus once to aggregate word counts, and the EM iterations run on those counts.
Texts are lowercased so that predictions are case-insensitive.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import iter_chunk_slices, find_run_starts, sum_runs
from kerbline.llm.corpus import (
    Columns,
    iter_chunks,
    map_partitions,
    map_chunks,
    apply_text_udf,
    settle,
    select_texts,
)
from kerbline.llm.lattice import Vocabulary

UNDETERMINED = "und"

# Cost scales with the distinct words per chunk, so larger chunks than usual are more efficient.
_CHUNK_BYTES = 6 * 1024**2

# Size budget per lattice: total word bytes multiplied by the number of languages.
_LATTICE_CELLS = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``log_chances`` holds log-probabilities, with one row per piece and one column per language.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        words = self.vocabulary.split(pc.utf8_lower(texts))
        word_lengths = pc.binary_length(words.distinct).to_numpy()
        word_scores = np.zeros((len(self.languages), len(word_lengths)))
        for chunk in iter_chunk_slices(
            word_lengths, _LATTICE_CELLS // len(self.languages)
        ):
            lattice = self.vocabulary.lattice(words.distinct[chunk])
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_chances).T
        return np.column_stack(
            [sum_runs(scores[words.codes], words.bounds) for scores in word_scores]
        )

    def predict(self, texts: pa.Array) -> Columns:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            log_joint = self.log_likelihoods(texts.filter(has_letter)) + self.log_priors
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return {"lang_pred": labels, "score": scores}


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    iterations: int = 3,
    smoothing: float = 1e-3,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the full text of every document with a non-null ``lang``.

    Texts with no letters are ignored, and duplicate rows are counted each time. With no training
    examples, the model labels every text as undetermined.

    Args:
        smoothing: The fraction of each language's probability mass spread uniformly over all pieces.
        max_languages: Bounds the model size, along with the vocabulary. Exceeding it is an error.
    """
    labeled_df = select_texts(
        docs.filter(F.isnotnull("lang")), F.col("lang").cast("string")
    )
    count_words = partial(_count_words, vocabulary=vocabulary)
    counts_df = settle(
        map_chunks(
            labeled_df, count_words, "lang string, text binary, uses long", _CHUNK_BYTES
        )
        .groupBy("lang", "text")
        .agg(F.sum("uses").alias("uses"))
    )
    doc_count_rows = (
        counts_df.filter(F.isnull("text"))
        .select("lang", "uses")
        .take(max_languages + 1)
    )
    if len(doc_count_rows) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    doc_counts = dict(sorted(doc_count_rows))
    uniform_log_probs = np.full(
        (vocabulary.size, len(doc_counts)), -np.log(vocabulary.size), np.float32
    )
    model = LanguageModel(
        vocabulary,
        list(doc_counts),
        np.log(list(doc_counts.values())),
        uniform_log_probs,
    )
    for _ in range(iterations if doc_counts else 0):
        expected_counts = _compute_expected_counts(
            counts_df.filter(F.isnotnull("text")), model
        )
        probs = (1 - smoothing) * expected_counts / expected_counts.sum(
            axis=0
        ) + smoothing / vocabulary.size
        model = replace(model, log_chances=np.log(probs).astype(np.float32))
    return model


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language (``lang_pred``) and its posterior (``score``)."""
    return apply_text_udf(
        text, model.predict, "lang_pred string, score double", _CHUNK_BYTES
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its text.

    Texts that are null or have no letters get "und" with a score of 0. Long texts are not
    truncated, ties are broken alphabetically by language, and duplicate rows get the same
    prediction. Rows with a null ID are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    predictions_df = select_texts(docs).select(
        "doc_id", predict_language(F.col("text"), model).alias("guess")
    )
    return predictions_df.select("doc_id", "guess.*")


def _count_words(rows: pa.RecordBatch, vocabulary: Vocabulary) -> Columns:
    """Count word occurrences per language. Rows with a null word hold the document counts."""
    rows = rows.filter(pc.match_substring_regex(rows["text"], r"\pL"))
    words = vocabulary.split(pc.utf8_lower(rows["text"]))
    languages = rows["lang"].dictionary_encode()
    doc_lang_bits = languages.indices.to_numpy().astype(np.int64) << 32
    word_lang_bits = np.repeat(doc_lang_bits, words.counts)
    packed_keys = np.append(
        word_lang_bits | words.codes, doc_lang_bits | len(words.distinct)
    )
    packed_keys.sort()
    run_starts = find_run_starts(packed_keys)
    word_dictionary = pa.concat_arrays(
        [words.distinct, pa.nulls(1, words.distinct.type)]
    )
    return {
        "lang": languages.dictionary.take(packed_keys[run_starts] >> 32),
        "text": word_dictionary.take(packed_keys[run_starts] & 0xFFFFFFFF),
        "uses": np.diff(run_starts, append=len(packed_keys)),
    }


def _compute_expected_counts(counts_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute expected piece counts per language over all segmentations (the E-step)."""
    shape = model.log_chances.shape
    size = model.log_chances.size

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(size)
        for batch in iter_chunks(batches):
            lattice = model.vocabulary.lattice(batch["text"])
            lang_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            flat_indices = np.ravel_multi_index(
                (lattice.pieces, lang_ids[lattice.strings]), shape
            )
            posteriors = lattice.posteriors(model.log_chances.reshape(-1)[flat_indices])
            np.add.at(
                totals,
                flat_indices,
                posteriors * batch["uses"].to_numpy()[lattice.strings],
            )
        yield {"cell": np.flatnonzero(totals), "uses": totals[totals > 0]}

    partial_sums_df = map_partitions(
        counts_df, aggregate_partition, "cell long, uses double"
    )
    sums = partial_sums_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["uses"].to_numpy(), size).reshape(
        shape
    )
