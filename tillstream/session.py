"""Spark session helpers and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillstream import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SCOPE_KEY = "tillstream.scope"

_steps_by_scope: dict[str, list[str]] = {}

# For writes whose readers don't rely on the _SUCCESS marker to detect completion.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this one has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down the planning of each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with `settings` overriding the library defaults, or apply only `settings` to an active one."""
    if SparkSession.getActiveSession():
        return SparkSession.builder.config(map=dict(settings or {})).getOrCreate()
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    if _is_local(spark):
        _apply_local_defaults(spark)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, under this application's ID.

    Its contents are safe to delete once the application has ended.
    """
    return f"{get_shared_folder(spark)}/tillstream/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared folder and read them back.

    This truncates lineage, survives executor loss, and gives Spark accurate size statistics for choosing join
    strategies. The files are deleted when the application ends, or when an enclosing `short_lived_steps` block exits.
    """
    spark = rows.sparkSession
    path = new_work_folder(spark, "step")
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    if (
        scope_paths := _steps_by_scope.get(
            spark.sparkContext.getLocalProperty(_SCOPE_KEY)
        )
    ) is not None:
        scope_paths.append(path)
    else:
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the block's `materialize` output on exit, so that long-running streams don't accumulate files."""
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    outer_scope_id, _steps_by_scope[scope_id] = sc.getLocalProperty(_SCOPE_KEY), []
    sc.setLocalProperty(_SCOPE_KEY, scope_id)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope_id)
        for path in _steps_by_scope.pop(scope_id):
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Partitions cached on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer detect the empty relation and prune the plan."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _apply_local_defaults(spark: SparkSession) -> None:
    """Override Spark's cluster-oriented defaults for local mode, unless the user has set them."""
    settings = {
        # A stream opens one state store per partition.
        _SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism),
        # Use all cores when writing a small table with many date partitions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Listing local folders on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # Hadoop already writes a checksum alongside every local file.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
