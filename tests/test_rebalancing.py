import math
import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest

from kerbline.models.transport import cheapest_moves
from kerbline.queries.catalog import load_sql
from kerbline.queries.models import plan_rebalancing_moves
from tests.support.compare import run_sql
from tests.support.tables import ride, collect_rows, write_data_folder


def haversine_angle(origin, destination):
    (lat1, lng1), (lat2, lng2) = (
        map(math.radians, point) for point in (origin, destination)
    )
    lng_term = math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lng_term))


@pytest.mark.parametrize("seed", range(30))
def test_move_cost_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    points = [(rng.uniform(50, 51), rng.uniform(4, 5)) for _ in range(9)]
    sources = rng.choices(range(4), k=7)
    targets = rng.choices(range(4, 9), k=7)
    surplus = [sources.count(cell) - targets.count(cell) for cell in range(9)]
    cells = pa.table([*zip(*points), surplus], ["latitude", "longitude", "surplus"])
    distances = [[haversine_angle(src, dst) for dst in points] for src in points]

    moves = cheapest_moves(cells).to_pylist()
    cost = sum(
        move["vehicles"] * distances[move["source"]][move["target"]] for move in moves
    )
    assignments = (
        zip(sources, permutation) for permutation in set(permutations(targets))
    )
    min_cost = min(
        sum(distances[src][dst] for src, dst in assignment)
        for assignment in assignments
    )
    assert cost == pytest.approx(min_cost)


@pytest.mark.parametrize("case", ["sample", "awkward", "empty"])
def test_moves_balance_every_cell(spark, sample_data, awkward_data, tmp_path, case):
    folders = {"sample": str(sample_data / "sf0.01"), "awkward": awkward_data}
    folder = folders.get(case) or write_data_folder(tmp_path)
    surplus = Counter()
    for row in run_sql(load_sql("shared/ride_facts"), folder).to_pylist():
        if (
            row["start_cell"]
            and row["end_cell"]
            and row["utc_start"]
            and row["distance"] <= 50
        ):
            surplus[row["utc_start"].date(), *row["start_cell"].values()] -= 1
            surplus[row["utc_start"].date(), *row["end_cell"].values()] += 1
    for day, *cells, vehicles, _ in collect_rows(plan_rebalancing_moves(spark, folder)):
        assert (
            surplus[day, *cells[2:]]
            <= -vehicles
            < 0
            < vehicles
            <= surplus[day, *cells[:2]]
        )
        surplus[day, *cells[:2]] -= vehicles
        surplus[day, *cells[2:]] += vehicles
    assert not any(surplus.values())


def test_rebalances_adjacent_cells_across_antimeridian(spark, tmp_path):
    northbound = (0.005, 179.995, 0.305, 179.995)
    southbound = (0.305, -179.995, 0.005, -179.995)
    rides = [
        ride("a", "v", 1, 2, points=northbound),
        ride("b", "v", 1, 2, points=southbound),
    ]
    moves = plan_rebalancing_moves(spark, write_data_folder(tmp_path, rides=rides))
    assert [km for (km,) in collect_rows(moves, "move_km")] == pytest.approx(
        [1.11] * 2, abs=0.01
    )
