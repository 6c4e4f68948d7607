from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lanetide.runtime import (
    LOW_RESOURCE_SETTINGS,
    frugally,
    run_in_parallel,
    materialise,
    materialise_columns,
    materialise_with_metrics,
    get_shared_dir,
    short_lived_tables,
    workspace,
)


def make_stub_session(master, settings):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, {}))
    assert (
        get_shared_dir(
            make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_materialise_checkpoints_to_shared_dir(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    paths_before = set(shared_dir.iterdir())
    df = materialise(spark.range(5))
    assert set(shared_dir.iterdir()) - paths_before
    assert df.count() == 5


def test_parallel_actions_preserve_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("lanetide.test", "inherited")
    assert run_in_parallel(
        spark, [spark.range(3).count, lambda: context.getLocalProperty("lanetide.test")]
    ) == [3, "inherited"]


def test_parallel_actions_propagate_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [lambda: 1, lambda: 1 / 0])


def test_workspace_cleans_up_only_its_own_tables_on_failure(spark):
    with pytest.raises(InterruptedError), workspace(spark) as store:
        temp_df = store(spark.range(5))
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        retained_df = materialise(temp_df)
        assert all(map(Path.exists, files))
        raise InterruptedError
    assert not any(map(Path.exists, files))
    assert retained_df.count() == 5


@pytest.mark.parametrize(("rows", "total"), [(10, 45), (0, None)])
def test_metrics_are_observed_during_materialisation(spark, rows, total):
    df, metrics = materialise_with_metrics(
        spark.range(rows).distinct(), {"rows": count("*"), "total": F.sum("id")}
    )
    assert (df.count(), metrics) == (rows, {"rows": rows, "total": total})


def test_overlapping_low_resource_contexts_restore_settings_on_last_exit(spark):
    def get_settings():
        return {key: spark.conf.get(key) for key in LOW_RESOURCE_SETTINGS}

    original_settings = get_settings()
    first_context = ExitStack()
    first_context.enter_context(frugally(spark))
    with frugally(spark):
        first_context.close()
        assert get_settings() == LOW_RESOURCE_SETTINGS
    assert get_settings() == original_settings


def test_short_lived_tables_deletes_only_tables_created_in_context(spark):
    def create_tables():
        return run_in_parallel(
            spark,
            [
                lambda: materialise(spark.range(2)),
                lambda: materialise_columns(spark.range(2)),
            ],
        )

    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_tables = create_tables()
    paths_before = set(shared_dir.iterdir())
    with short_lived_tables(spark):
        assert [df.count() for df in create_tables()] == [2, 2]
    assert set(shared_dir.iterdir()) <= paths_before
    assert [df.count() for df in existing_tables + create_tables()] == [2] * 4
