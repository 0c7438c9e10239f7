"""Tests for stored tables and scratch storage. All failures are injected by the tests."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from almoner.session import session_settings
from almoner.sources.locations import Location, TempFolderManager
from almoner.sources.scratch import (
    materialize,
    materialize_with_totals,
    scratch_root,
    scratch_scope,
)
from almoner.sources.stored_table import StoredTable
from tests.support import write_text_file, recorded_work, rows


def add_up(counts):
    return counts.groupBy("key").agg(F.sum("n").alias("n"))


def make_count_batch(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=1).selectExpr("1L AS n", "id AS key")


def list_version_dirs(location: Location) -> set[str]:
    return {child.name for child in location.glob("v*")}


def test_large_table_rewrites_only_changed_keys_until_compaction(
    spark, folder, as_if_large, monkeypatch
):
    monkeypatch.setattr("almoner.sources.stored_table._MAX_PENDING_CHANGES", 2)
    table = StoredTable(folder, ["key"])
    table.merge("base", make_count_batch(spark, 0, 100), add_up)
    rows_written = []
    for batch_id in range(4):
        previous_versions = list_version_dirs(folder)
        table.merge(batch_id, make_count_batch(spark, 99, 101 + batch_id), add_up)
        (new_version,) = list_version_dirs(folder) - previous_versions
        rows_written.append(spark.read.parquet((folder / new_version).path).count())
    assert rows_written == [2, 3, 103, 5]
    assert rows(StoredTable(folder, ["key"]).read())[98:] == [
        (98, 1),
        (99, 5),
        (100, 4),
        (101, 3),
        (102, 2),
        (103, 1),
    ]


def test_single_key_batch_reads_one_bucket(spark, folder, tmp_path, as_if_large):
    table = StoredTable(folder, ["key"], buckets=8)
    table.merge("base", make_count_batch(spark, 0, 100), add_up)
    other_bucket_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if 7 not in pq.read_table(file)["key"].to_pylist()
    ]
    for file in other_bucket_files:
        file.write_bytes(b"made unreadable")
    table.merge("one key", make_count_batch(spark, 7, 8), add_up)
    assert len(other_bucket_files) == 7 and (7, 2) in rows(
        table.read_around(make_count_batch(spark, 7, 8))
    )


def test_bucket_reads_use_partition_pruning_even_after_empty_batch(
    spark, folder, as_if_large, capsys
):
    table = StoredTable(folder, ["key"], buckets=8)
    table.append("base", make_count_batch(spark, 0, 100))
    table.append("empty", make_count_batch(spark, 0, 0))
    pruned_df = table.read_around(make_count_batch(spark, 7, 8))
    pruned_df.explain("formatted")
    assert any(
        "PartitionFilters" in line and "bucket_of_8" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert (
        pruned_df.columns == ["n", "key"]
        and (1, 7) in rows(pruned_df)
        and pruned_df.count() < 100
    )
    assert table.read_around(make_count_batch(spark, 0, 0)).isEmpty()


def test_bucket_count_can_change_between_runs(spark, folder, as_if_large):
    for n_buckets in (8, 3, 8):
        table = StoredTable(folder, ["key"], n_buckets)
        table.merge(len(table.batch_ids), make_count_batch(spark, 7, 8), add_up)
    assert rows(table.read()) == [(7, 3)]


def test_versions_from_previous_runs_are_listed_as_superseded(spark, folder):
    for batch_id in range(3):
        StoredTable(folder).replace(batch_id, make_count_batch(spark, 0, 1))
    assert [version.name[:2] for version in StoredTable(folder).superseded()] == [
        "v0",
        "v1",
    ]


def test_append_is_idempotent_for_any_batch_id_format(spark, folder):
    for batch_id in ("2025/01/02 a.b*", 7, "7", "2025/01/02 a.b*"):
        StoredTable(folder).append(batch_id, make_count_batch(spark, 0, 1))
    assert StoredTable(folder).read().count() == 2


def test_failed_batch_leaves_table_unchanged(spark, folder):
    table = StoredTable(folder, ["key"])
    table.merge(0, make_count_batch(spark, 0, 2), add_up)
    with pytest.raises(Exception, match="made to fail"):
        table.merge(
            1,
            make_count_batch(spark, 0, 2).filter(
                "assert_true(key = 0, 'made to fail') IS NULL"
            ),
            add_up,
        )
    reopened = StoredTable(folder, ["key"])
    assert rows(reopened.read()) == [(0, 1), (1, 1)]
    reopened.merge(1, make_count_batch(spark, 0, 2), add_up)
    assert rows(reopened.read()) == [(0, 2), (1, 2)]


def test_writer_deletes_only_its_own_old_versions(spark, folder):
    StoredTable(folder).replace("earlier run", make_count_batch(spark, 0, 1))
    previous_versions = list_version_dirs(folder)
    table = StoredTable(folder)
    for batch_id in range(4):
        table.replace(batch_id, make_count_batch(spark, 0, 1))
    assert (
        previous_versions < list_version_dirs(folder)
        and len(list_version_dirs(folder)) == 3
    )


def test_unmanaged_folders_are_not_deleted(folder):
    unmanaged_file = write_text_file(folder / "foreign", "file", "")
    TempFolderManager(folder).discard("foreign")
    assert unmanaged_file.exists()


@pytest.mark.parametrize(
    ("condition", "n", "total"),
    [("true", 10, 45), ("false", 0, None), ("id % 11 = 10", 0, None)],
)
def test_totals_are_computed_during_write_even_for_empty_result(
    spark, as_if_large, condition, n, total
):
    joined_df = spark.range(10).join(
        spark.range(10).filter(condition).repartition(2), "id"
    )
    materialized_df, totals = materialize_with_totals(
        joined_df, n=F.count("*"), total=F.sum("id")
    )
    assert totals == {"n": n, "total": total} and materialized_df.count() == n


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists() and outer_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(unconfigured_spark)


# Well below the actual size of the keys from ``make_wide_batch``, but well above Spark's size estimate.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "100k"}
COUNT_COLUMNS = [f"n{i}" for i in range(30)]


def make_wide_batch(spark, start: int):
    ids_df = spark.range(start, start + 4000, numPartitions=1)
    return ids_df.selectExpr(
        "sha2(string(id), 256) AS key", *(f"1L AS {name}" for name in COUNT_COLUMNS)
    )


def add_up_wide(counts):
    return counts.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )


def test_read_does_not_broadcast_keys_of_large_deltas(spark, folder):
    table = StoredTable(folder, ["key"], buckets=2)
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        for start in (0, 1000):
            table.merge(start, make_wide_batch(spark, start), add_up_wide)
        with recorded_work(spark) as metrics:
            assert rows(table.read().groupBy("n0").count()) == [(1, 2000), (2, 3000)]
    assert metrics.plans and not any(
        "BroadcastExchange" in plan for plan in metrics.plans
    )


def test_merge_does_not_broadcast_keys_of_large_batch(spark, folder):
    table = StoredTable(folder, ["key"], buckets=2)
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF), recorded_work(
        spark
    ) as metrics:
        for start in (0, 1000, 2000):
            table.merge(start, make_wide_batch(spark, start), add_up_wide)
    assert rows(table.read().groupBy("n0").count()) == [(1, 2000), (2, 2000), (3, 2000)]
    assert metrics.plans and not any(
        "BroadcastExchange" in plan for plan in metrics.plans
    )
