"""Scratch storage in the cluster's shared folder, and the per-task row limit.

Intermediate results are materialized as Parquet tables. Unlike cached blocks they survive executor loss, and
they give the planner accurate size statistics, so it broadcasts only tables that are actually small.
"""

import logging
import math
import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

from brandweave.sources.files import hadoop_path

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "BRANDWEAVE_LOCAL_FOLDER"
ROWS_PER_TASK_SETTING = "spark.brandweave.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
MAX_CONCURRENT_ACTIONS = 8

_application_scratch: dict[str, str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which must be configured when running on a cluster.

    Local mode falls back to the `BRANDWEAVE_LOCAL_FOLDER` environment variable, then to the warehouse directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return (
        folder
        or os.environ.get(LOCAL_FOLDER_VARIABLE)
        or spark.conf.get("spark.sql.warehouse.dir")
    ).rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared folder for this run of `job_name`."""
    if output_dir:
        return str(output_dir).rstrip("/")
    folder = (
        f"{get_shared_folder(spark)}/brandweave-output/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("writing output to %s", folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so they do not accumulate in long jobs and streams."""
    folder = _make_scratch_folder(spark)
    token = _scoped_scratch.set(folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        filesystem, path = hadoop_path(spark, folder)
        filesystem.delete(path, True)


def materialize(
    frame: DataFrame,
    spark: SparkSession | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `frame` to a scratch table and read it back, using session `spark` if given."""
    spark = spark or frame.sparkSession
    path = f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.options(**options or {}).parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[table] = path
    return table


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build_df())


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if location := _scratch_tables.pop(table, None):
            filesystem, path = hadoop_path(table.sparkSession, location)
            filesystem.delete(path, True)


def measure(frame: DataFrame, **aggregates: Column) -> Row:
    """Evaluate the named aggregates over all of `frame`."""
    return frame.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a Python task may hold in memory at once."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the minimum number of tasks needed to fit `row_count` rows within the per-task limit."""
    return max(1, math.ceil(row_count / rows_per_task(spark)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _get_scratch_folder(spark: SparkSession) -> str:
    if scoped_folder := _scoped_scratch.get():
        return scoped_folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        folder = _make_scratch_folder(spark)
        filesystem, path = hadoop_path(spark, folder)
        filesystem.deleteOnExit(path)
        _application_scratch[app_id] = folder
    return _application_scratch[app_id]


def _make_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named scratch folder. These are the only folders that the library ever deletes."""
    folder = f"{get_shared_folder(spark)}/brandweave-scratch-{uuid.uuid4().hex}"
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return folder
