"""SparkSession setup and the shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import io
import posixpath
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from pathlib import Path
from urllib.parse import urlsplit

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default encoding, this lets readers skip row groups when filtering on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split inputs of a few megabytes, such as a micro-batch, across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Long-running jobs reuse a few hundred generated classes and leave small checkpoints behind every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    name: str = "tidemark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They do not affect results, so any session works."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count to use where AQE cannot choose one. Spark's default only suits a cluster."""
    if spark.conf.get(PARTITIONS_SETTING, None) is None and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(PARTITIONS_SETTING))


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out, and then has a temporary folder until it exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None and _is_local_mode(spark):
        temp_dir = tempfile.mkdtemp(prefix="tidemark-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    elif current_dir is None:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory, without creating it."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was already submitted as an archive."""
    package = resources.files(__package__)
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not isinstance(package, Path):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        archive_file = Location(spark, f"{new_folder(spark, package.name)}.zip")
        archive_file.create(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_file.path)
        _shipped_contexts.add(spark.sparkContext)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
