"""Shared Spark runtime utilities: scratch storage, checkpointing and concurrent actions."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from queue import SimpleQueue
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanetide.storage import remove_at_exit, remove_scratch, write_bytes

PARALLEL_ACTIONS_SETTING = "spark.lanetide.parallelActions"
PARALLEL_ACTIONS = 8
SPLITS_PER_PARTITION = 8
MAX_SPLITS = 100_000
LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when an action finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit Arrow batch size for wide rows, since Python workers hold several copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# Writes a DataFrame to shared storage and returns a DataFrame backed by the stored data.
Materialiser = Callable[[DataFrame], DataFrame]

_folder_lock = threading.RLock()
_settings_lock = threading.Lock()
_low_resource_ref_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}
# Spark local property that identifies the active `short_lived_tables` scope. `run_in_parallel` threads inherit it.
_TEMP_SCOPE_PROPERTY = "lanetide.shortLivedTables"
_cleanup_callbacks: dict[str, list[Callable[[], None]]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="lanetide-"))
        return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_temporary(
    spark: SparkSession, prefix: str, write_fn: Callable[[str], None]
) -> str:
    """Call `write_fn` on a new scratch path and return the path. It is deleted on application exit at the latest."""
    path = make_scratch_path(spark, prefix)
    write_fn(path)
    remove_at_exit(spark, path)
    _register_cleanup(spark, partial(remove_scratch, spark, path))
    return path


def materialise(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to reliable storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    _register_cleanup(frame.sparkSession, partial(discard, checkpointed_df))
    return checkpointed_df


def discard(stored: DataFrame) -> None:
    """Delete a `materialise` checkpoint without waiting for garbage collection. `stored` becomes unreadable."""
    checkpoint_file = stored._jdf.queryExecution().logical().rdd().getCheckpointFile()
    remove_scratch(stored.sparkSession, checkpoint_file.get())


def materialise_columns(frame: DataFrame) -> DataFrame:
    """Materialise `frame` as shared Parquet, enabling column pruning and predicate pushdown on wide tables."""
    spark = frame.sparkSession
    path = write_temporary(spark, "table", frame.write.parquet)
    return spark.read.schema(frame.schema).parquet(path)


def materialise_with_metrics(
    frame: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the result of `materialise_columns` and the `aggregates` observed over all rows during the write.

    The metrics are exact because Spark counts each final-stage task once, even if it is retried.
    """
    observation = Observation()
    stored_df = materialise_columns(
        frame.observe(
            observation, *(agg.alias(name) for name, agg in aggregates.items())
        )
    )
    return stored_df, observation.get


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables materialised in this context by the current thread or via `run_in_parallel`."""
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    parent_scope_id, _cleanup_callbacks[scope_id] = (
        sc.getLocalProperty(_TEMP_SCOPE_PROPERTY),
        [],
    )
    sc.setLocalProperty(_TEMP_SCOPE_PROPERTY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_TEMP_SCOPE_PROPERTY, parent_scope_id)
        for callback in _cleanup_callbacks.pop(scope_id):
            callback()


def _register_cleanup(spark: SparkSession, callback: Callable[[], None]) -> None:
    _cleanup_callbacks.get(
        spark.sparkContext.getLocalProperty(_TEMP_SCOPE_PROPERTY), []
    ).append(callback)


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply `LOW_RESOURCE_SETTINGS`, restoring the original settings when the last overlapping context exits."""

    def apply_settings(settings: Mapping[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)

    with _settings_lock:
        _original_settings.setdefault(
            spark, {key: spark.conf.get(key) for key in LOW_RESOURCE_SETTINGS}
        )
        _low_resource_ref_counts[spark] += 1
        apply_settings(LOW_RESOURCE_SETTINGS)
    try:
        yield
    finally:
        with _settings_lock:
            _low_resource_ref_counts[spark] -= 1
            if not _low_resource_ref_counts[spark]:
                del _low_resource_ref_counts[spark]
                apply_settings(_original_settings.pop(spark))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a materialiser for intermediate tables, limiting a multi-step job's shuffle disk use to one step at a time.

    Tables are written as Parquet to the shared directory, so they survive executor loss and each step's shuffle
    files can be deleted after its write. The tables are deleted on exit; `materialise` any that are needed later.
    """
    workspace_dir = make_scratch_path(spark, "workspace")

    def write_intermediate(frame: DataFrame) -> DataFrame:
        path = f"{workspace_dir}/{uuid.uuid4().hex}"
        frame.write.parquet(path, compression="zstd")
        return spark.read.schema(frame.schema).parquet(path)

    try:
        with frugally(spark):
            yield write_intermediate
    finally:
        remove_scratch(spark, workspace_dir)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    with _folder_lock:
        zip_suffix = f"/{package_dir.name}-modules.zip"
        if not package_dir.is_dir() or any(
            path.endswith(zip_suffix) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        zip_path = get_shared_dir(spark) + zip_suffix
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)


def get_split_count(spark: SparkSession) -> int:
    """Return the number of equal-sized splits needed for hash partitioning to balance the load across tasks."""
    return min(
        SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_SPLITS,
    )


def run_in_parallel(
    spark: SparkSession,
    actions: Iterable[Callable[[], Any]],
    max_workers: int | None = None,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Each action starts as soon as one of `max_workers` threads is free. After a failure, pending actions are skipped.
    """
    failed = threading.Event()

    def run_action(action: Callable[[], Any]) -> Any:
        try:
            return None if failed.is_set() else action()
        except BaseException:
            failed.set()
            raise

    executor = ThreadPoolExecutor(
        max_workers
        or int(spark.conf.get(PARALLEL_ACTIONS_SETTING, str(PARALLEL_ACTIONS)))
    )
    try:
        futures = [
            executor.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        executor.shutdown(cancel_futures=True)


def run_in_fair_pools(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], pools: Sequence[str]
) -> list:
    """Run actions via `run_in_parallel`, giving each running action its own scheduler pool for all its Spark jobs.

    With `spark.scheduler.mode=FAIR` the pools share the cluster equally, so an expensive action cannot starve others.
    """
    available_pools: SimpleQueue[str] = SimpleQueue()
    for pool in pools:
        available_pools.put(pool)

    def run_in_pool(action: Callable[[], Any]) -> Any:
        pool = available_pools.get()
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", pool)
        try:
            return action()
        finally:
            available_pools.put(pool)

    return run_in_parallel(
        spark, [partial(run_in_pool, action) for action in actions], len(pools)
    )


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
