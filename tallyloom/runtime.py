"""Spark session setup, the shared scratch folder, and helpers to materialise and collect DataFrames."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.errors import DataCheckError, TallyloomError

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class PlanThreshold:
    """A configurable size threshold at which an operator switches execution plan. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


ROWS_PER_SLICE = PlanThreshold("spark.tallyloom.rowsPerSlice", 250_000)
BROADCAST_ROWS = PlanThreshold("spark.tallyloom.broadcastRows", 250_000)
LOCAL_CELLS = PlanThreshold("spark.tallyloom.localCells", 50_000)

_materialised_frames: WeakSet[DataFrame] = WeakSet()
_run_folders_root: ContextVar[str | None] = ContextVar("run_folders_home", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName("tallyloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def make_importable(spark: SparkSession) -> None:
    """Add the library to ``PYTHONPATH`` so that workers sharing this filesystem can import it without installation."""
    worker_env = spark.sparkContext.environment
    project_root = str(Path(__file__).resolve().parents[1])
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if project_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, project_root])


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise TallyloomError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique path under the current run folder root, which defaults to the shared folder."""
    root = _run_folders_root.get() or get_shared_folder(spark)
    return f"{root.rstrip('/')}/tallyloom-{uuid.uuid4().hex}"


@contextmanager
def run_folders_under(home: str) -> Iterator[None]:
    """Use ``home`` as the root for this thread's new run folders, so that they can be cleaned up together."""
    token = _run_folders_root.set(home)
    try:
        yield
    finally:
        _run_folders_root.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so that it is computed once and survives executor loss.

    Checkpoints lack column pruning, so they suit aggregates. Use :func:`materialise_to_parquet` for row-level data.
    """
    if df in _materialised_frames:
        return df
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    checkpointed_df = df.checkpoint()
    _materialised_frames.add(checkpointed_df)
    return checkpointed_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless the session already configures it.

    Otherwise shuffle files remain until the next garbage collection, and a multi-step job needs disk for all of them.
    """
    was_unset = spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
    if was_unset:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialise_to_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a large DataFrame as Parquet in the shared folder, so that later scans can prune columns."""
    if df in _materialised_frames:
        return df
    spark = df.sparkSession
    folder = folder or new_run_folder(spark)
    with releasing_shuffles(spark):
        df.write.parquet(folder)
    materialised_df = spark.read.schema(df.schema).parquet(folder)
    _materialised_frames.add(materialised_df)
    return materialised_df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_small(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``DataCheckError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataCheckError(
            f"expected at most {limit} {description}, but there are more"
        )
    return rows


def content_hash(df: DataFrame) -> str:
    """Return a hash of a DataFrame that is independent of row order and partitioning. Rows must be distinct."""
    n_rows, xor_hash = df.selectExpr("count(*)", "hex(bit_xor(xxhash64(*)))").first()
    return f"{n_rows}-{xor_hash}"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
