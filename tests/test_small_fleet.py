"""Test cycles and reports on a fleet small enough to verify by hand. Times are hours of one day."""

import json

import pytest

from kerbline.jobs.cycles import rebuild_cycles
from kerbline.plans.holding import tag_rides
from kerbline.plans.report import look_up, build_vehicle_reports
from kerbline.queries.trial import warehouse_with_reports
from kerbline.schemas import CYCLE_KEY
from kerbline.sources.data_folder import DataFolder
from tests.support.tables import (
    deployment,
    sort_rows,
    pickup,
    ride,
    collect_rows,
    write_data_folder,
)

DEPLOYMENTS = [
    deployment("d01", "v1", 8),
    deployment("d02", "v1", 13),
    deployment("d03", "v2", 8),
    deployment("d04", "v3", 8),
    deployment("d05", "v3", 10),
    deployment("d06", "v4", 8),
    deployment("d07", "v5", 8),
    deployment("d08", "v5", None),
    deployment("d09", "v6", 8),
    deployment("d10", None, 8),
    *(deployment(f"d1{hour}", "v7", hour) for hour in range(1, 7)),
]
PICKUPS = [
    pickup("p01", "v1", "QA", 12),
    pickup("p02", "v1", "QA", 20),
    pickup("p03", "v2", "QB", 8),
    pickup("p04", "v2", "QB", 10),
    pickup("p05", "v2", "QB", 10),
    pickup("p06", "v3", "QC", 7),
    pickup("p07", "v3", "QD", 9),
    pickup("p08", "v5", "QE", 11),
    pickup("p09", "v6", "QF", 9),
    pickup("p10", "v7", "QG", 7),
    pickup("p11", "v8", "QH", 7),
    pickup("p12", None, "QI", 9),
]
RIDES = [
    ride("r01", "v1", 13, 13.25, 3.0),
    ride("r02", "v1", 14, 14.25, None),
    ride("r03", "v1", 15, 15.25, 9.5),
    ride("r04", "v1", 16, 16.25, 1.0),
    ride("r05", "v1", 17, 17.25, 4.0),
    ride("r06", "v1", 19.5, 20, 5.0),
    ride("r07", "v1", 19.75, 20.25, 99.0),
    ride("r08", "v1", 18, None, 50.0),
    ride("r09", "v1", 9, 9.25, 70.0),
    ride("r10", "v3", 10, None, 2.5, points=(52.37, 4.89, None, None)),
    ride("r11", "v3", 9.75, 10.25, 8.0),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    write_data_folder(folder, rides=RIDES, deployments=DEPLOYMENTS, pickups=PICKUPS)
    warehouse = warehouse_with_reports(DataFolder(spark, str(folder)))
    rebuild_cycles(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def cycles(warehouse):
    return collect_rows(warehouse.cycles.read(), *CYCLE_KEY)


@pytest.fixture(scope="module")
def reports(warehouse):
    return collect_summaries(warehouse.reports.read())


def collect_summaries(reports_df):
    rows = collect_rows(
        reports_df,
        "qr_code",
        "status",
        "rides.ride_id",
        "deployments.deployment_task_id",
    )
    return {code: tuple(summary) for code, *summary in rows}


@pytest.mark.parametrize(
    ("task_id", "pickups_and_codes"),
    [
        pytest.param("d01", [("p01", "QA")], id="the earliest later pickup closes it"),
        pytest.param(
            "d03", [("p04", "QB"), ("p05", "QB")], id="ties count, the same instant not"
        ),
        pytest.param(
            "d04", [("p07", "QC"), ("p07", "QD")], id="a row for every code ever read"
        ),
        pytest.param(
            "d05", [(None, "QC"), (None, "QD")], id="an open cycle has its codes"
        ),
        pytest.param("d06", [(None, None)], id="never picked up"),
        pytest.param("d08", [(None, "QE")], id="never resolved"),
        pytest.param("d10", [(None, None)], id="null vehicles do not match"),
        pytest.param("d11", [("p10", "QG")], id="a pickup is not used up"),
        pytest.param(
            "d16", [("p10", "QG")], id="the same pickup closes a later one too"
        ),
    ],
)
def test_cycle_rows_per_deployment(cycles, task_id, pickups_and_codes):
    assert [row[1:] for row in cycles if row[0] == task_id] == pickups_and_codes


def test_cycle_ids_are_unique(warehouse, cycles):
    assert (
        len(set(collect_rows(warehouse.cycles.read().filter("id > 0"), "id")))
        == len(cycles)
        == 19
    )


@pytest.mark.parametrize(
    ("code", "rides", "deployments"),
    [
        pytest.param(
            "QA", ["r01", "r02", "r03", "r05", "r06"], None, id="unpriced beats paid"
        ),
        pytest.param("QB", None, ["d03"], id="the twin of the latest cycle is listed"),
        pytest.param(
            "QC", ["r10"], ["d04"], id="an open cycle takes a ride without an end"
        ),
        pytest.param(
            "QD", ["r10"], ["d04"], id="each code of a vehicle has the report"
        ),
        pytest.param("QF", None, [], id="an empty list is not an absent one"),
        pytest.param(
            "QG", None, ["d15", "d14", "d13", "d12"], id="at most four earlier cycles"
        ),
    ],
)
def test_report(reports, code, rides, deployments):
    assert reports[code] == ("ok", rides, deployments)


def test_reports_include_only_qr_codes_with_cycles(reports):
    assert list(reports) == ["QA", "QB", "QC", "QD", "QE", "QF", "QG"]


def test_report_length_is_configurable(warehouse):
    summaries = collect_summaries(
        build_vehicle_reports(warehouse.cycles.read(), warehouse.read_rides(), n=2)
    )
    assert summaries["QA"] == ("ok", ["r02", "r03"], None)
    assert summaries["QG"] == ("ok", None, ["d15"])


def test_tag_rides_at_cycle_boundary(spark, tmp_path):
    start_hours = {"early": 1, "twin_a": 3, "twin_b": 3, "open": 5}
    folder = write_data_folder(
        tmp_path,
        deployments=[
            deployment(task_id, "v", hour) for task_id, hour in start_hours.items()
        ],
        pickups=[pickup("p", "v", "Q", 5)],
        rides=[
            ride("up_to_it", "v", 4, 5),
            ride("only_then", "v", 5, 5),
            ride("back_from_it", "v", 5, 2),
            ride("on_from_it", "v", 5, 6),
            ride("across_it", "v", 4, 6),
        ],
    )
    data = DataFolder(spark, folder)
    tagged_df = tag_rides(data.rides, data.deployments, data.pickups)
    assert collect_rows(
        tagged_df, "ride_id", "deployment_task_id", "holding_cycles"
    ) == sort_rows(
        [
            ("up_to_it", "twin_a", 3),
            ("only_then", "open", 4),
            ("back_from_it", "open", 2),
            ("on_from_it", "open", 1),
            ("across_it", None, 0),
        ]
    )
