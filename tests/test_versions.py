from pathlib import Path
from unittest.mock import Mock

import pytest

from tabprep.sources import storage, versions
from tabprep.sources.versions import (
    VersionedTable,
    current_version_folder,
    new_version,
    publish_table,
)
from tests.support import assert_same_rows, settings


def test_rerun_replaces_output_only_on_success(spark, output):
    with pytest.raises(FileNotFoundError):
        current_version_folder(spark, output)
    publish_table(spark.range(3), output)
    publish_table(spark.range(2), output)
    with pytest.raises(ZeroDivisionError), new_version(spark, output) as folder:
        spark.range(9).write.parquet(folder)
        raise ZeroDivisionError
    assert spark.read.parquet(current_version_folder(spark, output)).count() == 2


def test_existing_files_in_output_folder_are_preserved(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    publish_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"
    with pytest.raises(FileExistsError):
        storage.write_json(spark, str(tmp_path / "notes.txt"), {})


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_compaction_keeps_all_rows_or_latest_per_key(spark, output, monkeypatch, keys):
    monkeypatch.setattr(versions, "MERGED_PARTS", 2)
    table = VersionedTable(spark, output, "id bigint, step int", keys)
    added_rows = []
    assert table.read().collect() == []
    for step in range(5):
        table.add(spark.range(step, step + 2).selectExpr("id", f"{step} AS step"))
        added_rows += [(step, step), (step + 1, step)]
        assert versions.get_latest_version_number(spark, output) == step + 1
    assert_same_rows(
        table.read().collect(), dict(added_rows).items() if keys else added_rows
    )
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 2


@pytest.mark.parametrize(("reclaim", "n_parts"), [("false", 8), ("true", 3)])
def test_cleanup_is_opt_in_and_deletes_only_own_compacted_parts(
    spark, output, monkeypatch, reclaim, n_parts
):
    monkeypatch.setattr(versions, "MERGED_PARTS", 2)
    VersionedTable(spark, output, "id bigint").add(spark.range(1))
    [other_writer_part], table = Path(output).glob("v*"), VersionedTable(
        spark, output, "id bigint"
    )
    with settings(spark, {versions.RECLAIM_SETTING: reclaim}):
        for step in range(1, 5):
            table.add(spark.range(step, step + 1))
    assert sorted(row.id for row in table.read().collect()) == list(range(5))
    assert other_writer_part.exists() and len(list(Path(output).glob("v*"))) == n_parts


def test_working_folder_is_removed_on_exception(spark):
    with pytest.raises(ZeroDivisionError), storage.working_folder(
        spark, "work"
    ) as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise ZeroDivisionError
    assert not Path(folder).exists()


def test_add_is_idempotent_per_batch_id(spark, output):
    table = VersionedTable(spark, output, "id bigint")
    for batch_id in (0, 1, 1):
        table.add(spark.range(2), batch_id)
    assert table.read().count() == 4


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert Path(storage.scratch_folder(spark, "work")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_folder(cluster_session)
