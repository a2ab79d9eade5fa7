"""Fuzzy matching of mistyped or misread QR codes using the symmetric delete algorithm.

Two strings within edit distance n can be made equal by deleting at most n characters from each.
These deletion variants serve as join keys, so only candidate pairs that share one are compared.
Smaller distances are tried first, so when known codes are dense, few reach the wider searches.
"""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.joins import union_all
from kerbline.plans.cycles import vehicle_codes
from kerbline.runtime.scratch import materialize

# Prefix length used to generate variants. Edit distance is still computed on the full code.
_KEY_LENGTH = 48


def suggest_codes(
    requests: DataFrame, deployments: DataFrame, pickups: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each requested code without a cycle, return the closest codes with one, including ties.

    Edit distance is computed after NFKC normalization, ASCII uppercasing and trimming spaces. A
    code with no match within ``max_edits`` yields one row with a null suggestion and distance.
    """
    deployed_vehicles = deployments.select("vehicle_id").distinct()
    known = _normalize_codes(
        vehicle_codes(pickups)
        .dropna()
        .join(deployed_vehicles, "vehicle_id", "left_semi")
    )
    unknown = _normalize_codes(
        requests.select("qr_code").distinct().join(known, "qr_code", "left_anti")
    )
    targets = known.select(
        F.col("qr_code").alias("suggested_code"), F.col("form").alias("target")
    )

    unmatched = unknown.select("form").distinct()
    matches = []
    for edits in range(max_edits + 1):
        matches.append(
            materialize(
                _match_within_edit_distance(
                    unmatched, targets.select("target").distinct(), edits
                )
            )
        )
        unmatched = unmatched.join(matches[-1], "form", "left_anti")
    suggestions = union_all(matches).join(targets, "target")
    return unknown.join(suggestions, "form", "left").select(
        "qr_code", "suggested_code", "edits"
    )


def _normalize_codes(codes: DataFrame) -> DataFrame:
    """Return each distinct ``qr_code`` with its normalized ``form``."""

    @F.arrow_udf("string")
    def normalize_nfkc(texts: pa.Array) -> pa.Array:
        normalized = [unicodedata.normalize("NFKC", text) for text in texts.to_pylist()]
        return pa.array(normalized, pa.string())

    upper = F.translate(
        normalize_nfkc("qr_code"), string.ascii_lowercase, string.ascii_uppercase
    )
    return materialize(
        codes.select("qr_code").distinct().withColumn("form", F.trim(upper))
    )


def _match_within_edit_distance(
    forms: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``form`` and ``target`` pairs within Levenshtein distance ``max_edits``.

    Spark's size estimate ignores the explode, which yields up to about a thousand variants per
    code for two edits. Without the repartition and merge hint, it would generate them in one or
    two tasks and broadcast an entire side of the join.
    """

    def explode_variants(df: DataFrame, col_name: str) -> DataFrame:
        repartitioned = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, col_name
        )
        return repartitioned.select(
            col_name,
            F.explode(_deletion_variants(F.col(col_name), max_edits)).alias("variant"),
        )

    return (
        explode_variants(forms, "form")
        .join(explode_variants(targets, "target").hint("merge"), "variant")
        .filter(F.levenshtein("form", "target", max_edits) >= 0)
        .select("form", "target")
        .distinct()
        .withColumn("edits", F.lit(max_edits))
    )


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return all variants of the text's prefix with up to ``max_deletions`` characters removed."""

    def expand_deletions(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda pos: F.overlay(variant, F.lit(""), pos, F.lit(1))
        )

    variants = F.array(F.left(text, F.lit(_KEY_LENGTH)))
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, expand_deletions)))
    return variants
