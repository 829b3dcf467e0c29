from datetime import datetime
from types import SimpleNamespace

import pytest

from logloom.session import new_workspace_path, get_checkpoint_dir
from logloom.sources.folders import Location, OwnedFolder
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.runs import Run
from logloom.sources.snapshots import SnapshotStore
from tests.comparing import assert_same_rows
from tests.files import write_lines


def test_workspace_path_is_under_configured_checkpoint_dir(spark):
    assert new_workspace_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        OwnedFolder(Location(spark, str(tmp_path)), "theirs")


def test_snapshot_store_skips_incomplete_versions_and_prunes_only_versions_it_wrote(
    spark, tmp_path
):
    SnapshotStore(spark, str(tmp_path), "id bigint").save(0, spark.range(0))
    (tmp_path / "version-000000000099-unfinished").mkdir()
    snapshots = SnapshotStore(spark, str(tmp_path), "id bigint")
    for version in range(1, 6):
        snapshots.save(version, spark.range(version))
    assert (
        snapshots.read().count(),
        snapshots.latest(before=5).count(),
        snapshots.latest(before=0),
    ) == (5, 4, None)
    assert sorted(int(path.name.split("-")[1]) for path in tmp_path.iterdir()) == [
        0,
        3,
        4,
        5,
        99,
    ]


def test_resumed_run_ignores_temporary_files_and_rejects_partial_output(
    spark, tmp_path
):
    run = Run(spark, str(tmp_path), datetime(2026, 3, 19))
    run_prefix = "2026/03/19/2026-03-19T00-00-00"
    orphaned_files = [
        f"{run_prefix}-killed/_temporary/0/task_1_0001_m_000000/part-0.json",
        f"{run_prefix}-torn/part-0.json",
    ]
    write_lines(tmp_path, dict.fromkeys(orphaned_files, ['{"id": 0}']))
    run.write("killed", spark.range(3))
    assert run.read("killed").count() == 3
    with pytest.raises(FileExistsError):
        run.write("torn", spark.range(3))


@pytest.mark.parametrize("names_in_filter", [2, 3])
def test_reads_affected_partitions_regardless_of_filter_limit(
    spark, tmp_path, names_in_filter
):
    schema = "id bigint, day int"
    rows = [(0, None), (1, 1), (2, 1), (3, 2)]
    table = PartitionedTable(spark, str(tmp_path), schema, ["day"])
    table.append(spark.createDataFrame(rows, schema))
    partition_keys_df = spark.createDataFrame([(None,), (1,), (1,), (9,)], "day int")
    assert_same_rows(
        table.read_partitions_of(partition_keys_df, names_in_filter), rows[:3]
    )


def test_register_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        PartitionedTable(
            spark, str(tmp_path), "id bigint, day string", ["day"]
        ).register("precious")
    assert spark.table("precious").count() == 3
