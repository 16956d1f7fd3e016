from pathlib import Path
from types import SimpleNamespace

import pytest

from acequia import runtime
from acequia.operators.dedupe import DedupeSpec
from acequia.sources.warehouse import TableLayout, Warehouse
from tests.support import assert_rows_equal


def test_multi_table_writes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.transaction() as tx:
        assert tx.replace("a", spark.range(2)) == 2
        assert tx.append("b", tx.read("a")) == 2
        assert not warehouse.snapshot().tables
    assert_rows_equal(Warehouse(spark, warehouse.root).read("b"), [(0,), (1,)])


def test_failed_write_rolls_back_transaction(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    with pytest.raises(
        Exception, match="DIVIDE_BY_ZERO"
    ), warehouse.transaction() as tx:
        tx.replace("b", spark.range(5))
        tx.append(
            "a", spark.range(20, numPartitions=4).selectExpr("1 div (19 - id) as id")
        )
    assert list(warehouse.snapshot().tables) == ["a"]
    assert_rows_equal(warehouse.read("a"), [(0,)])


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    original_df = warehouse.replace("a", spark.range(2))
    assert_rows_equal(
        warehouse.replace("a", original_df.selectExpr("id + 10 as other")),
        [(10,), (11,)],
    )
    assert_rows_equal(original_df, [(0,), (1,)])


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace("a", spark.range(1))
        warehouse.replace("b", spark.range(2))
    with pytest.raises(
        RuntimeError, match="another transaction"
    ), warehouse.transaction() as tx:
        tx.append("a", spark.range(5))
        warehouse.replace("a", spark.range(3))
    assert [warehouse.read(name).count() for name in "ab"] == [3, 2]


def test_add_columns_preserves_rows_and_is_idempotent(spark, warehouse):
    warehouse.replace("a", spark.range(1))
    evolved_schema = spark.range(1).selectExpr("'x' as note", "id").schema
    for _ in range(2):
        with warehouse.transaction() as tx:
            tx.add_columns("a", evolved_schema)
    assert warehouse.snapshot().version == 2
    assert_rows_equal(warehouse.read("a"), [(0, None)])


def test_append_and_compaction_do_not_rewrite_other_partitions_or_large_base_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("acequia.sources.warehouse.LOOSE_FOLDERS", 2)
    with warehouse.transaction() as tx:
        tx.replace("a", spark.range(100), TableLayout("int(id % 2)"))
        base_folders = tx.folders("a")
        for row_id in (101, 103, 105, 107):
            assert (
                tx.append(
                    "a", spark.range(row_id, row_id + 1), TableLayout("int(id % 2)")
                )
                == 1
            )
    assert (
        len(tx.folders("a")) == 3
        and set(base_folders) < set(tx.folders("a"))
        and tx.row_count("a") == 104
    )
    assert_rows_equal(
        warehouse.snapshot().read("a", partitions=[1]), spark.range(1, 108, 2)
    )


def test_merge_on_read_is_consistent_before_and_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("acequia.sources.warehouse.LOOSE_FOLDERS", 2)
    dedupe_spec = DedupeSpec(["id"], ["-day"], {"seen": "sum(seen)"})
    for write_count, (day, latest_day, folder_count) in enumerate(
        [(5, 5, 1), (2, 5, 2), (7, 7, 1), (6, 7, 2)], 1
    ):
        with warehouse.transaction() as tx:
            tx.fold(
                "a",
                spark.range(2).selectExpr("id", f"{day} AS day", "1 AS seen"),
                dedupe_spec,
            )
        assert_rows_equal(
            warehouse.read("a"),
            [(0, latest_day, write_count), (1, latest_day, write_count)],
        )
        assert (len(tx.folders("a")), tx.row_count("a")) == (folder_count, 2)


def test_transaction_starts_from_latest_commit(warehouse):
    for commit_number in range(1, 20):
        with warehouse.transaction() as tx:
            assert tx.version == tx.notes.get("number", 0) == commit_number - 1
            tx.notes["number"] = commit_number


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    assert warehouse.read("a", if_absent="x int").isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.read("a")


def test_materialize_writes_to_checkpoint_dir(spark):
    file_path, *_ = runtime.materialize(spark.range(1), "probe").inputFiles()
    assert Path(runtime.get_checkpoint_dir(spark)).name in Path(file_path).parts


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_session)
