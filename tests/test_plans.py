"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from kerbline.operators.slices import skew_join
from kerbline.plans.cycles import build_dated_cycles, deployment_cycles
from kerbline.plans.merging import get_rows_to_insert
from kerbline.plans.parsing import bad_records, validate_records
from kerbline.plans.report import get_current_cycles, look_up, get_top_rides
from kerbline.queries import audits, codes, cycles, earnings, maps, operations
from kerbline.queries.trial import warehouse_with_reports
from kerbline.runtime.scratch import materialize
from kerbline.schemas import RIDES
from kerbline.sources.data_folder import DataFolder

SLOW_OPERATORS = [
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
    "SinglePartition",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def data(spark, awkward_data):
    return DataFolder(spark, awkward_data)


@pytest.fixture(scope="module")
def warehouse(data):
    return warehouse_with_reports(data)


@pytest.mark.parametrize(
    "query",
    [
        cycles.latest_cycles,
        cycles.rides_by_cycle,
        audits.position_jumps,
        audits.rides_outside_cycles,
        codes.qr_label_history,
        earnings.cycle_performance,
        earnings.top_rides_per_cycle,
        maps.origin_destination_flows,
        operations.depot_turnaround,
    ],
)
def test_sliced_plans_avoid_slow_operators(slicing_spark, awkward_data, plan_of, query):
    plan = plan_of(query(slicing_spark, awkward_data))
    assert "_slice" in plan
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []


def test_next_pickup_lookup_uses_one_shuffle_and_no_join(data, plan_of):
    plan = plan_of(build_dated_cycles(data.deployments, data.pickups))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
    assert "qr_code" not in plan


def test_report_applies_window_group_limit_before_shuffle(data, plan_of):
    cycles_df = materialize(deployment_cycles(data.deployments, data.pickups))
    plan = plan_of(get_top_rides(get_current_cycles(cycles_df), data.rides))
    assert plan.count("Window [") == plan.count(", Partial") == 2


def test_skew_join_broadcasts_lookup_only_within_size_threshold(
    spark, slicing_spark, data, plan_of
):
    def build_join(session):
        tables = DataFolder(session, data.root)
        return skew_join(
            tables.rides, tables.pickups, "vehicle_id", split_by=["ride_id"]
        )

    assert "Exchange hashpartitioning" not in plan_of(build_join(spark))
    assert re.search(
        r"SortMergeJoin \[vehicle_id#\d+, _slice", plan_of(build_join(slicing_spark))
    )


def test_qr_code_lookup_uses_predicate_pushdown(warehouse, plan_of):
    assert "EqualTo(qr_code,QA)" in plan_of(
        look_up(warehouse.reports.read(), "QA"), "formatted"
    )


def test_small_batch_is_broadcast_joined_to_existing_keys(data, plan_of):
    plan = plan_of(
        get_rows_to_insert(data.staged(RIDES), data.rides, RIDES), "formatted"
    )
    assert "BroadcastHashJoin LeftSemi BuildRight" in plan
    assert "ReadSchema: struct<ride_id:string>" in plan


def test_filtering_bad_records_does_not_repeat_parsing(data, plan_of):
    plan = plan_of(bad_records(validate_records(data.bucket_records)), "formatted")
    assert (
        plan.count("regexp_extract_all")
        == plan.count("StringStartsWith(file_name")
        == 3
    )
