"""Test that incremental refreshes match a full rebuild and are idempotent."""

from unittest.mock import patch

import pytest

from kerbline.jobs import cycles
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.cycles import deployment_cycles
from kerbline.plans.report import build_vehicle_reports
from kerbline.queries import imports
from kerbline.queries.trial import (
    warehouse_with_stale_cycles,
)
from kerbline.schemas import DEPLOYMENTS, PICKUPS, TASK_FEEDS
from kerbline.sources.data_folder import DataFolder
from kerbline.sources.tables import VersionedTable, create_local_df
from tests.support.compare import assert_matches
from tests.support.tables import deployment, pickup, collect_rows


class Interrupted(Exception):
    pass


def interrupt(*_):
    raise Interrupted


@pytest.fixture
def data(spark, awkward_data):
    return DataFolder(spark, awkward_data)


def test_cycle_refresh_matches_full_rebuild_and_preserves_ids(data):
    warehouse = warehouse_with_stale_cycles(data)
    new_tasks = {feed: data.staged(feed) for feed in TASK_FEEDS}
    ids_before = {row[1:]: row[0] for row in collect_rows(warehouse.cycles.read())}

    cycles.refresh_cycles(warehouse, new_tasks)
    refreshed_rows = collect_rows(warehouse.cycles.read())
    assert_matches(warehouse.cycles.read().drop("id"), "overwrite_cycles", data)
    assert len({row[0] for row in refreshed_rows}) == len(refreshed_rows)
    assert all(ids_before.get(row[1:], row[0]) == row[0] for row in refreshed_rows)

    assert cycles.refresh_cycles(warehouse, new_tasks).isEmpty()
    assert collect_rows(warehouse.cycles.read()) == refreshed_rows


def test_refresh_rebuilds_only_recent_history_unless_qr_code_is_new(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def append_tasks(feed, *rows):
        tasks_df = create_local_df(spark, rows, feed.schema)
        warehouse.base(feed).append(tasks_df)
        return {feed: tasks_df}

    def measure_refresh(new_tasks):
        """Run and verify a refresh; return counts of rebuilt deployments and cycle table reads."""
        original_read = VersionedTable.read
        with (
            patch.object(
                cycles, "deployment_cycles", side_effect=deployment_cycles
            ) as rebuild_spy,
            patch.object(
                VersionedTable, "read", autospec=True, side_effect=original_read
            ) as read_spy,
        ):
            cycles.refresh_cycles(warehouse, new_tasks)
        cycles_df = warehouse.cycles.read()
        assert collect_rows(cycles_df.drop("id")) == collect_rows(
            deployment_cycles(*warehouse.read_tasks())
        )
        assert cycles_df.select("id").distinct().count() == cycles_df.count()
        return rebuild_spy.call_args.args[0].count(), read_spy.call_count

    append_tasks(DEPLOYMENTS, *(deployment(f"d{n}", "v", 10 * n) for n in range(50)))
    append_tasks(PICKUPS, *(pickup(f"p{n}", "v", "old", 10 * n + 5) for n in range(49)))
    cycles.rebuild_cycles(warehouse)
    assert measure_refresh(append_tasks(PICKUPS, pickup("a", "v", "old", 471))) == (
        3,
        2,
    )
    assert measure_refresh(append_tasks(DEPLOYMENTS, deployment("b", "v", 485))) == (
        3,
        1,
    )
    assert measure_refresh(append_tasks(PICKUPS, pickup("c", "v", "new", 495))) == (
        51,
        1,
    )


def test_refresh_recent_cycles_pushes_down_pickup_time_filter(data, capsys):
    warehouse = warehouse_with_stale_cycles(data)
    with patch.object(
        cycles, "deployment_cycles", side_effect=deployment_cycles
    ) as rebuild_spy:
        cycles.refresh_recent_cycles(warehouse)
    rebuild_spy.call_args.args[1].explain("formatted")
    assert "GreaterThanOrEqual(time_task_created," in capsys.readouterr().out


def test_nonexistent_table_location_raises(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), {"pickups": str(tmp_path / "pikups")})
    with pytest.raises(FileNotFoundError, match="no pickups table"):
        cycles.rebuild_cycles(warehouse)


def test_refresh_recent_cycles_is_idempotent(data):
    warehouse = warehouse_with_stale_cycles(data)
    first_result = collect_rows(cycles.refresh_recent_cycles(warehouse))
    assert collect_rows(cycles.refresh_recent_cycles(warehouse)) == first_result


def test_registry_assigns_unique_surrogate_key_to_every_vehicle(spark, sample_data):
    data = DataFolder(spark, str(sample_data / "sf0.01"))
    registry = imports.vehicle_registry(spark, data.root)
    assert_matches(registry.drop("vehicle_key"), "shared/registered_vehicles", data)
    keys = collect_rows(registry, "vehicle_key")
    assert keys == [(key,) for key in range(1, len(keys) + 1)]
