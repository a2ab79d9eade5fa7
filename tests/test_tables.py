from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbline.runtime.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from kerbline.schemas import FLAG, INT, TEXT, make_struct
from kerbline.sources import tables
from kerbline.sources.tables import (
    IS_DELETED,
    InsertOnlyTable,
    VersionedTable,
    create_local_df,
)
from tests.support.tables import collect_rows, write_parquet

ENTRY_SCHEMA = make_struct(key=TEXT, value=INT)
CHANGE_SCHEMA = make_struct(ENTRY_SCHEMA, **{IS_DELETED: FLAG})


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), ENTRY_SCHEMA, ["key"])
    table.replace(create_local_df(spark, [("a", 1), (None, 2)], ENTRY_SCHEMA))
    return table


def test_insert_only_table_skips_existing_keys(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path / "table"), ENTRY_SCHEMA, ["key"])
    assert collect_rows(table.read()) == []
    assert table.insert(create_local_df(spark, [("a", 1)], ENTRY_SCHEMA)) == 1
    assert table.insert(create_local_df(spark, [("a", 9), ("A", 2)], ENTRY_SCHEMA)) == 1
    assert table.insert(create_local_df(spark, [("A", 3)], ENTRY_SCHEMA)) == 0
    assert collect_rows(spark.read.parquet(table.path)) == [("A", 2), ("a", 1)]


def test_insert_ignores_uncommitted_files_from_interrupted_insert(spark, tmp_path):
    stale_task_dir = tmp_path / "_temporary" / "0" / "task_1_0001_m_000000"
    write_parquet(stale_task_dir / "part-00000.parquet", [("a", 1)], ENTRY_SCHEMA)
    table = InsertOnlyTable(spark, str(tmp_path), ENTRY_SCHEMA, ["key"])
    table.insert(create_local_df(spark, [("a", 1)], ENTRY_SCHEMA))
    assert collect_rows(table.read()) == [("a", 1)]


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") * 10))
    assert collect_rows(table.read()) == [(None, 20), ("a", 10)]
    assert collect_rows(snapshot_df) == [(None, 2), ("a", 1)]
    assert [Path(path).name for path in table.superseded_paths()] == ["v000000001-full"]


def test_changes_apply_in_order_and_support_null_keys(spark, table):
    table.apply(
        create_local_df(
            spark, [(None, None, True), ("b", 3, False), ("c", 4, False)], CHANGE_SCHEMA
        )
    )
    table.apply(
        create_local_df(
            spark, [("c", 4, True), ("a", 1, True), ("a", 5, False)], CHANGE_SCHEMA
        )
    )
    assert collect_rows(table.read()) == [("a", 5), ("b", 3)]
    table.upsert(create_local_df(spark, [(None, 6)], ENTRY_SCHEMA))
    assert collect_rows(table.read()) == [(None, 6), ("a", 5), ("b", 3)]


def test_failed_write_is_not_visible_and_does_not_block_retry(spark, table):
    failing_df = table.read().withColumn(
        IS_DELETED, F.assert_true(F.col("value") < 2).isNull()
    )
    with pytest.raises(PySparkException):
        table.apply(failing_df, tag="first")
    assert collect_rows(table.read()) == [(None, 2), ("a", 1)]
    assert not table.has_applied("first")

    table.apply(create_local_df(spark, [("a", 1, True)], CHANGE_SCHEMA), tag="first")
    assert collect_rows(table.read()) == [(None, 2)]
    assert table.has_applied("first")


def test_change_sets_over_limit_are_compacted_into_full_version(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    for value in range(3):
        table.apply(
            create_local_df(spark, [("a", value, False)], CHANGE_SCHEMA),
            tag=f"set{value}",
        )
    (version_path,) = table.current_paths()
    assert collect_rows(spark.read.parquet(version_path)) == [(None, 2), ("a", 2)]
    assert table.has_applied("set2")


def test_small_changes_are_merged_without_rewriting_a_large_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    keys_df = spark.range(50_000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("key")
    )
    table.replace(table.read().union(keys_df.withColumn("value", F.lit(0))))
    (full_version_path,) = table.current_paths()
    table.upsert(keys_df.limit(5000).withColumn("value", F.lit(-1)))
    large_changes_path = table.current_paths()[-1]
    for value, key in enumerate(["b", "c", "b", "d"]):
        table.apply(
            create_local_df(
                spark, [(key, value, False), ("a", 0, True)], CHANGE_SCHEMA
            ),
            tag=key,
        )

    assert (
        table.current_paths()[:-1] == [full_version_path, large_changes_path]
        and table.newest_tag() == "d"
    )
    assert len(table.superseded_paths()) == 7
    assert collect_rows(table.read().filter("length(key) = 1")) == [
        ("b", 2),
        ("c", 1),
        ("d", 3),
    ]
    assert table.read().filter("value = -1").count() == 5000


def test_rewrite_commits_only_after_validation_and_allows_later_inserts(
    spark, tmp_path
):
    table = InsertOnlyTable(spark, str(tmp_path / "table"), ENTRY_SCHEMA, ["key"])
    table.insert(create_local_df(spark, [("a", 1), ("b", 2)], ENTRY_SCHEMA))
    nondeterministic_key = F.try_reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    with pytest.raises(RuntimeError, match="does not hold the rows"):
        table.rewrite(table.read().withColumn("key", nondeterministic_key))
    table.insert(create_local_df(spark, [("c", 3)], ENTRY_SCHEMA))

    table.rewrite(table.read().filter("key != 'a'"))
    table.insert(create_local_df(spark, [("b", 9), ("d", 4)], ENTRY_SCHEMA))
    assert collect_rows(spark.read.parquet(table.data_path())) == [
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
