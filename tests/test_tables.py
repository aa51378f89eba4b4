"""Test that table writes are idempotent and recover from interruptions without data loss."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, data_files
from tickfold.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from tickfold.sinks.tables import DerivedTable


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, total bigint, part int"
    )


def add_up(parts):
    return parts.groupBy("key", "part").agg(F.sum("total").alias("total"))


def test_refresh_overwrites_table_even_with_empty_input(warehouse, rows):
    warehouse.refresh("report", rows(("a", 1, 1)))
    assert_rows_equal(warehouse.refresh("report", rows(("b", 2, 2))), [("b", 2, 2)])
    assert_rows_equal(warehouse.refresh("report", rows()), [])


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "data").mkdir()
    (tmp_path / "data/notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="don't belong"):
        DerivedTable(spark, str(tmp_path)).overwrite(rows())
    assert (tmp_path / "data/notes.txt").exists()


def test_append_is_idempotent_per_batch(warehouse, rows):
    table = warehouse.append_table("log", "part")
    for batch_id in (0, 0, 1):
        table.append(batch_id, rows(("a", batch_id, None)))
    assert_rows_equal(
        table.read_partitions([None]), [("a", 0, None, 0), ("a", 1, None, 1)]
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.merge_table("totals", "part")
    table.merge(0, rows(("a", 1, 0), ("b", 1, 0), ("c", 1, 2)), ["key"], add_up)
    unaffected_files = data_files(table, "part=2")
    for _ in range(2):
        table.merge(1, rows(("a", 5, 0), ("d", 7, None)), ["key"], add_up)
    assert_rows_equal(
        table.read(), [("a", 6, 0), ("b", 1, 0), ("c", 1, 2), ("d", 7, None)]
    )
    assert data_files(table, "part=2") == unaffected_files


def test_merge_restores_partition_lost_in_interrupted_overwrite(
    warehouse, rows, monkeypatch
):
    table = warehouse.merge_table("totals", "part")
    table.merge(0, rows(("a", 1, 1), ("b", 1, 1)), ["key"], add_up)

    def delete_partition_and_fail(_):
        shutil.rmtree(Path(table.data.path, "part=1"))
        raise InterruptedError

    monkeypatch.setattr(table, "_publish", delete_partition_and_fail)
    with pytest.raises(InterruptedError):
        table.merge(1, rows(("a", 5, 1)), ["key"], add_up)

    reopened_table = warehouse.merge_table("totals", "part")
    reopened_table.merge(2, rows(("b", 10, 1)), ["key"], add_up)
    reopened_table.merge(1, rows(("a", 5, 1)), ["key"], add_up)
    assert_rows_equal(reopened_table.read(), [("a", 6, 1), ("b", 11, 1)])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    shared_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        scratch_folder(mock_spark, "rows")
