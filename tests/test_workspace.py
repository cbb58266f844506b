"""Tests for intermediate result storage and overwrite protection."""

from types import SimpleNamespace

import pytest

from newsloom.workspace import (
    SHARED_FOLDER_SETTING,
    exists,
    new_workspace,
    releasing_intermediates,
    run_concurrently,
    save,
    get_shared_folder,
    write_and_read,
)


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_workspaces_use_shared_folder_on_cluster():
    session = make_fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    first_path = new_workspace(session, "job")
    second_path = new_workspace(session, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/newsloom/job_"
    )


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_cluster_session({}))


def test_save_overwrites_only_previous_output(spark, tmp_path):
    save(
        spark.range(3).selectExpr("id", "id AS part"),
        str(tmp_path),
        partition_by=["part"],
    )
    save(spark.range(2), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        save(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_releasing_intermediates_deletes_only_temp_tables_created_in_scope(
    spark, tmp_path
):
    existing_df = write_and_read(spark.range(2))
    with releasing_intermediates(spark):
        (temp_df,) = run_concurrently(spark, lambda: write_and_read(existing_df))
        output_df = write_and_read(temp_df, str(tmp_path))
    assert (
        not exists(spark, temp_df.inputFiles()[0])
        and existing_df.count() == output_df.count() == 2
    )
