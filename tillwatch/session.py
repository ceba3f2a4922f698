"""SparkSession setup and the shared directory for intermediate job results."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.files import Location

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96 timestamps, this type has column statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running services checkpoint in every micro-batch, so stale checkpoints must be cleaned up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch uses more generated classes than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Seen event IDs and per-user totals never expire, so keep state on disk and upload only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="tillwatch-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def freeze(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small jobs do not leave cores idle, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not it is installed on the executors."""
    with _setup_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module_path in sorted(package_dir.rglob("*.py")):
                    archive.writestr(
                        module_path.relative_to(package_dir.parent).as_posix(),
                        module_path.read_bytes(),
                    )
            zip_location = Location(
                spark, new_workspace_path(spark, "package") + ".zip"
            )
            zip_location.write(buffer.getvalue())
            spark.sparkContext.addPyFile(zip_location.uri)
        _contexts_with_package.add(spark.sparkContext)
