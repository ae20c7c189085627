"""Test the Spark session config and the staging of intermediate results in the directory shared by all executors."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from candlemill.sinks.jdbc import jdbc_table_from_config
from candlemill.workspace import (
    scratch_space,
    shared_folder,
    stage_as_parquet,
    stage_with_cleanup,
)


def make_stub_cluster_session(settings):
    """Return a minimal stub of a cluster SparkSession, sufficient to resolve the shared directory."""
    conf = SimpleNamespace(get=settings.get, getAll=settings)
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_session_enables_aqe_and_disables_spark_ui(spark):
    conf = spark.sparkContext.getConf()
    for feature in ("", "coalescePartitions.", "skewJoin."):
        assert conf.get(f"spark.sql.adaptive.{feature}enabled") == "true"
    assert (
        conf.get("spark.serializer").endswith("KryoSerializer")
        and spark.sparkContext.uiWebUrl is None
    )
    assert (
        conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    ), "the caller's settings win"


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    assert (
        shared_folder(
            make_stub_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_cluster_session({}))
    with pytest.raises(RuntimeError, match="jdbc.url"):
        jdbc_table_from_config(make_stub_cluster_session({}))


def test_scratch_space_removes_only_its_own_files(spark, own_shared_folder):
    retained_files = get_input_files(stage_as_parquet(spark.range(3)))
    with scratch_space(spark):
        scratch_files = get_input_files(stage_as_parquet(spark.range(3)))
        assert all(
            path.exists() and path.is_relative_to(own_shared_folder)
            for path in retained_files + scratch_files
        )
    assert all(path.exists() for path in retained_files) and not any(
        path.exists() for path in scratch_files
    )


def test_result_is_readable_after_staging_cleanup(spark, own_shared_folder):
    result_df = stage_with_cleanup(
        spark, lambda: stage_as_parquet(spark.range(5)).filter("id < 3")
    )
    assert result_df.count() == 3 and len(list(own_shared_folder.iterdir())) == 1
