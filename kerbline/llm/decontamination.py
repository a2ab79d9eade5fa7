"""Detect benchmark items in a corpus with greedy string tiling, even if their text is reordered.

A *seed* is an n-gram of ``min_match`` words, the minimum tile length. Documents are joined to
items on their seeds, and a pair is tiled only if its seeds could cover enough of the item.
A bounded-size bitmap of benchmark seeds filters out nearly all non-matching seeds before the
shuffle, so the corpus only needs to be scanned and the benchmark can be of any size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.corpus import (
    Columns,
    map_chunks,
    sanitize_text,
    settle,
    select_texts,
    bloom_filter_texts,
)
from kerbline.llm.string_tiling import RollingHashes, find_greedy_tiles
from kerbline.llm.words import tokenize_alphanumeric, ngram_hashes
from kerbline.operators.slices import skew_join

_OVERLAPS_SCHEMA = """doc_id long, item long, coverage double,
    tiles array<struct<item_start: int, doc_start: int, length: int>>"""

# Bitmap bits per benchmark seed. The total bitmap size is capped at 32 MB.
_BITS_PER_SEED = 2048
_MOST_BITS = 2**28

# A seed shared by more items than this is treated as template text, such as question boilerplate.
_TEMPLATE_ITEM_THRESHOLD = 16
_ITEMS_PER_ROW = 256


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 5,
    min_coverage: float = 0.5
) -> DataFrame:
    """Return the document-item pairs whose tiles cover at least ``min_coverage`` of the item.

    Output columns are ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, measured in words. Words
    are case-insensitive alphanumeric tokens. Ties between equally long matches are broken by the
    earliest position in the item, then in the document.

    On either side, texts that are null, empty or shorter than ``min_match`` words never match. Long
    texts are not truncated. Duplicate rows count once, and if a ``doc_id`` has several texts, the
    best match is kept. Documents with a null id are dropped, but items may have a null id.
    Other columns are ignored, and an empty input produces no pairs.

    Args:
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.
        min_match: The minimum tile length, in words.
        min_coverage: The minimum fraction of an item's words that the tiles must cover.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage must lie in (0, 1]"
        )
    texts = select_texts(docs)
    item_lookup = benchmark.select(
        "item_id", sanitize_text(F.col("text")).alias("text")
    ).distinct()
    item_lookup = settle(item_lookup.withColumn("item", F.xxhash64("text")))
    items = item_lookup.select("item", "text").distinct()

    pairs = _find_candidate_pairs(
        texts, _build_seed_index(items, min_match, min_coverage), min_match
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("item"))
    candidates = settle(
        skew_join(pairs, items, "item", split_by=["doc_id"])
        .withColumn("row", F.floor(row_number / _ITEMS_PER_ROW))
        .groupBy("doc_id", "row")
        .agg(F.collect_list(F.struct("item", "text")).alias("items"))
    )
    tile_pairs = partial(
        _tile_candidate_pairs, min_match=min_match, min_coverage=min_coverage
    )
    best_matches = settle(
        map_chunks(
            bloom_filter_texts(texts, candidates).join(candidates, "doc_id"),
            tile_pairs,
            _OVERLAPS_SCHEMA,
        )
        .groupBy("doc_id", "item")
        .agg(F.max(F.struct("coverage", "tiles")).alias("best"))
    )
    overlaps = skew_join(
        best_matches, item_lookup.drop("text"), "item", split_by=["doc_id"]
    )
    return overlaps.select("doc_id", "item_id", "best.*")


def summarize_contamination(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the maximum ``coverage`` for each row with an id."""
    overlap_stats = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.max("coverage").alias("coverage")
    )
    return (
        select_texts(docs)
        .join(overlap_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            "n_items",
            "coverage",
        )
        .fillna(0)
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Index each item's seeds with their positions (``places``) and required words (``needed``).

    Joining on template seeds would pair every document containing the template with every item
    that uses it. They are therefore assumed to match and excluded from the join, unless they alone
    reach ``min_coverage`` for the item.
    """
    schema_ddl = "item long, n_words int, at int, seed long"
    seeds = settle(
        map_chunks(items, partial(_extract_item_seeds, length=min_match), schema_ddl)
    )
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("holders"))
    template_seeds = settle(
        item_counts.filter(F.col("holders") > _TEMPLATE_ITEM_THRESHOLD)
    )
    flagged_seeds = skew_join(seeds, template_seeds, "seed", "left", split_by=["item"])
    is_template = F.isnotnull("holders")
    by_item = flagged_seeds.groupBy("item", "n_words").agg(
        _count_covered_words(
            F.collect_list(F.when(is_template, F.col("at"))), min_match
        ).alias("given"),
        F.collect_list(F.struct("seed", "at", is_template.alias("is_template"))).alias(
            "seeds"
        ),
    )
    skip_templates = F.col("given") / F.col("n_words") < min_coverage
    min_words = F.floor(F.col("n_words") * min_coverage) - F.when(
        skip_templates, F.col("given")
    ).otherwise(0)
    return settle(
        by_item.select(
            "item",
            min_words.alias("needed"),
            skip_templates.alias("skips"),
            F.inline("seeds"),
        )
        .filter(~(F.col("skips") & F.col("is_template")))
        .groupBy("item", "needed", "seed")
        .agg(F.collect_list("at").alias("places"))
    )


def _find_candidate_pairs(
    texts: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return the ``(doc_id, item)`` pairs whose shared seeds cover the required number of words."""
    extract_seeds = partial(
        _extract_document_seeds, length=min_match, bitmap=_build_seed_bitmap(item_seeds)
    )
    doc_seeds = settle(map_chunks(texts, extract_seeds, "doc_id long, seed long"))
    covered_words = _count_covered_words(F.flatten(F.collect_set("places")), min_match)
    return settle(
        skew_join(doc_seeds, item_seeds, "seed", split_by=["doc_id"])
        .groupBy("doc_id", "item", "needed")
        .agg(covered_words.alias("covered"))
        .filter(F.col("covered") >= F.col("needed"))
        .select("doc_id", "item")
    )


def _count_covered_words(starts: Column, length: int) -> Column:
    spans = F.transform(starts, lambda start: F.sequence(start, start + length - 1))
    return F.size(F.array_distinct(F.flatten(spans)))


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """Build a bitmap with each seed's bit set, stored as a power-of-two number of 64-bit words."""
    num_bits = min(1 << (seeds.count() * _BITS_PER_SEED + 63).bit_length(), _MOST_BITS)
    nonzero_words = (
        seeds.select(F.pmod("seed", F.lit(num_bits)).cast("int").alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, bit % 64)")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _extract_item_seeds(rows: pa.RecordBatch, length: int) -> Columns:
    words = tokenize_alphanumeric(rows["text"])
    row_indices, starts = words.grams(length)
    return {
        "item": rows["item"].take(row_indices),
        "n_words": words.counts[row_indices],
        "at": starts - words.bounds[row_indices],
        "seed": ngram_hashes(words.hashes(fold_case=True), length)[starts].view(
            np.int64
        ),
    }


def _extract_document_seeds(
    rows: pa.RecordBatch, length: int, bitmap: np.ndarray
) -> Columns:
    words = tokenize_alphanumeric(rows["text"])
    seeds = ngram_hashes(words.hashes(fold_case=True), length).view(np.int64)
    starts = np.flatnonzero(
        bitmap[(seeds >> 6) & (len(bitmap) - 1)] >> (seeds & 63) & 1
    )
    row_indices = np.searchsorted(words.bounds, starts, "right") - 1
    matches = np.column_stack((rows["doc_id"].to_numpy()[row_indices], seeds[starts]))
    doc_ids, seeds = np.unique(
        matches[starts + length <= words.bounds[row_indices + 1]], axis=0
    ).T
    return {"doc_id": doc_ids, "seed": seeds}


def _tile_candidate_pairs(
    rows: pa.RecordBatch, min_match: int, min_coverage: float
) -> Columns:
    items = rows["items"].flatten()
    patterns = zip(
        items.field("item").to_pylist(), _build_rolling_hashes(items.field("text"))
    )
    item_counts = rows["items"].value_lengths().to_pylist()
    matches = {"doc_id": [], "item": [], "coverage": [], "tiles": []}
    texts = _build_rolling_hashes(rows["text"])
    for doc_id, text, item_count in zip(rows["doc_id"].to_pylist(), texts, item_counts):
        for item, pattern in islice(patterns, item_count):
            tiles = find_greedy_tiles(pattern, text, min_match)
            coverage = sum(tile.length for tile in tiles) / len(pattern.tokens)
            if coverage >= min_coverage:
                for column, value in zip(
                    matches.values(), (doc_id, item, coverage, sorted(tiles))
                ):
                    column.append(value)
    return matches


def _build_rolling_hashes(texts: pa.Array) -> Iterator[RollingHashes]:
    words = tokenize_alphanumeric(texts)
    return map(
        RollingHashes, np.split(words.hashes(fold_case=True), words.bounds[1:-1])
    )
