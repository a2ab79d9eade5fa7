"""Test QR code suggestions against a brute-force pairwise comparison, using synthetic codes."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from kerbline.analytics.suggestions import suggest_codes
from kerbline.sources.data_folder import DataFolder
from tests.support.tables import (
    at_hour,
    deployment,
    sort_rows,
    pickup,
    collect_rows,
    write_data_folder,
)
from tests.support.task_log import logged_tasks

ALPHABET = "aABＢéÉ\U0001f6f4 "
LONG_PREFIX = "https://fleet.example/a/very/long/prefix/that/all/share/"


def edit_distance(*codes):
    normalized_codes = (unicodedata.normalize("NFKC", code) for code in codes)
    source, target = (
        text.encode().upper().decode().strip(" ") for text in normalized_codes
    )
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            substitution_cost = prev_row[j] + (source_char != target_char)
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, substitution_cost))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 2])
def test_suggests_known_codes_with_minimum_edit_distance(spark, tmp_path, max_edits):
    rng = random.Random(0)

    def generate_codes(count):
        suffixes = (
            "".join(rng.choices(ALPHABET, k=rng.randrange(8))) for _ in range(count)
        )
        return {
            rng.choice(["", "", LONG_PREFIX, LONG_PREFIX[1:]]) + suffix
            for suffix in suffixes
        }

    known_codes = generate_codes(60) | {""}
    requested_codes = generate_codes(150) | {"UNDEPLOYED"}
    pickups = [pickup(code, "v", code, 1) for code in known_codes]
    folder = write_data_folder(
        tmp_path,
        deployments=[deployment("d", "v", 0), deployment("e", None, 0)],
        pickups=[
            *pickups,
            pickup("p", "w", "UNDEPLOYED", 1),
            pickup("q", "v", None, 1),
        ],
        report_requests=[
            (i, code, at_hour(2)) for i, code in enumerate(requested_codes)
        ]
        * 2,
    )
    expected = []
    for code in requested_codes - known_codes:
        distances = {
            candidate: edit_distance(code, candidate) for candidate in known_codes
        }
        min_dist = min(*distances.values(), max_edits)
        matches = [
            (code, candidate, dist)
            for candidate, dist in distances.items()
            if dist == min_dist
        ]
        expected += matches or [(code, None, None)]

    data = DataFolder(spark, folder)
    suggestions_df = suggest_codes(
        data.report_requests, data.deployments, data.pickups, max_edits
    )
    assert collect_rows(suggestions_df) == sort_rows(expected)


def test_variants_are_distributed_across_tasks_even_when_codes_are_broadcastable(
    spark, tmp_path
):
    session, num_codes = spark.newSession(), 2000
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    code_col = F.upper(F.md5(F.col("id").cast("string"))).substr(1, 12)
    fleet_df = session.range(num_codes).select(
        code_col.alias("vehicle_id"), code_col.alias("qr_code")
    )
    requests_df = fleet_df.select(F.concat("qr_code", F.lit("??")).alias("qr_code"))
    with logged_tasks(session, tmp_path / "log") as task_metrics:
        actual = collect_rows(suggest_codes(requests_df, fleet_df, fleet_df))

    assert actual == sort_rows(
        [(f"{code}??", code, 2) for _, code in fleet_df.collect()]
    )
    rows_per_task = max(task_metrics.rows_by_stage.values(), key=sum)
    assert sum(rows_per_task) > 100 * num_codes and max(rows_per_task) < 0.2 * sum(
        rows_per_task
    )
