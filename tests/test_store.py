from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, get_file_mtimes, month, create_df
from verdigrid.plans.stages import BUILT, REUSED, StageStore
from verdigrid.sources.store import StoredTable
from verdigrid.workspace import resolve_output_dir, get_checkpoint_dir

SCHEMA = "cell_id string, obs_date date, ndvi double"
KEY = ["cell_id", "obs_date"]
ROWS = [("a", month(0), 0.1), ("a", month(1), 0.2), ("b", month(1), None)]


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), ["obs_date"]).replace(
        create_df(spark, SCHEMA, ROWS)
    )


def inject_failure(df):
    return df.withColumn(
        "ndvi", F.expr("if(cell_id = 'b', raise_error('stopped'), 1D)")
    )


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    snapshot_df = table.read()
    updates = [("a", month(1), None), ("c", month(2), 0.7)]
    for _ in range(2):
        table.upsert(create_df(spark, SCHEMA, updates), KEY)
        assert_rows_equal(table.read(), [ROWS[0], ROWS[2], *updates])
    assert table.manifest().partitions["obs_date=2015-01-01"] == [1]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_rows_equal(snapshot_df, ROWS)
    obsolete_dirs = [
        f"{tmp_path}/version=1/obs_date=2015-02-01",
        f"{tmp_path}/version=2",
    ]
    assert table.obsolete_folders() == obsolete_dirs


def test_upsert_does_not_list_other_partitions_or_older_versions(
    spark, table, monkeypatch
):
    updates_df = create_df(spark, SCHEMA, [("c", month(1), 0.7), ("d", None, 0.1)])
    monkeypatch.setattr(
        table.folder, "versions", lambda: pytest.fail("Versions were listed.")
    )
    affected_df = table.upsert(updates_df, KEY).read_around(updates_df)
    assert affected_df.count() == 4
    assert not any("2015-01-01" in file for file in affected_df.inputFiles())


def test_read_sees_writes_from_another_instance(spark, table, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(create_df(spark, SCHEMA, ROWS[:1]))
    assert_rows_equal(table.read(), ROWS[:1])


def test_failed_write_preserves_existing_data(spark, table):
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(inject_failure(table.read()), KEY)
    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(
        table.replace(create_df(spark, SCHEMA, ROWS[:1])).read(), ROWS[:1]
    )


def test_empty_table_preserves_schema(spark, table):
    empty_df = create_df(spark, SCHEMA, [])
    assert table.replace(empty_df).read().dtypes == empty_df.dtypes
    assert_rows_equal(table.read(), [])
    assert_rows_equal(table.upsert(create_df(spark, SCHEMA, ROWS), KEY).read(), ROWS)


def test_first_upsert_partitions_an_unpartitioned_table(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(create_df(spark, SCHEMA, ROWS[:2]))
    partitioned = StoredTable(spark, str(tmp_path), ["obs_date"])
    with pytest.raises(ValueError, match="partitioned by"):
        partitioned.append(create_df(spark, SCHEMA, ROWS[2:]))
    assert_rows_equal(
        partitioned.upsert(create_df(spark, SCHEMA, ROWS[2:]), KEY).read(), ROWS
    )
    assert len(partitioned.manifest().partitions) == 2


def test_stage_is_reused_unless_forced_or_incomplete(spark, tmp_path, caplog):
    def run_stage(df, force=False):
        stages = StageStore(spark, str(tmp_path), force)
        return stages.ensure("panel", lambda: df).count(), stages.actions["panel"]

    df = create_df(spark, SCHEMA, ROWS)
    with pytest.raises(PySparkException):
        run_stage(inject_failure(df.repartition(2)))
    assert (tmp_path / "panel/version=1").exists()
    with caplog.at_level("INFO", "verdigrid"):
        assert run_stage(df) == (3, BUILT)
    assert "rows 3, min_date 2015-01-01, max_date 2015-02-01" in caplog.text
    assert run_stage(df.limit(1)) == (3, REUSED)
    assert run_stage(df.limit(0), force=True) == (0, BUILT)


def test_output_dir_defaults_to_checkpoint_dir(spark):
    assert resolve_output_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
