"""Shared scratch space for intermediate tables, and concurrent execution of Spark actions."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet v2 delta-encodes increasing integers and dictionary-encodes high-precision decimals.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, for output with no explicit destination."""
    return f"{shared_root(spark)}/starmart-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str, *, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a new shared scratch directory and read them back.

    This truncates the lineage, survives executor loss, and gives later steps column pruning and
    accurate size statistics. The directory is deleted when the enclosing ``scratch_scope`` exits,
    or on application exit if there is none. Use ``compact`` for large numeric tables.
    """
    spark = rows.sparkSession
    scratch_dir = new_output_path(spark, label)
    rows.write.options(**(COMPACT_PARQUET if compact else {})).parquet(scratch_dir)
    fs = FileSystem(spark, scratch_dir)
    if cleanup := _cleanup.get():
        cleanup.callback(fs.remove, scratch_dir)
    else:
        fs.remove_on_exit(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized within a ``with`` block or decorated function when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


@contextmanager
def default_setting(rows: DataFrame, name: str, value: int) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session where config ``name`` is ``value`` unless already set.

    Changing the original session could affect another thread's job between planning and execution.
    """
    spark = rows.sparkSession
    view_name = f"starmart_{uuid.uuid4().hex}"
    cloned_session = spark.newSession()
    settings = {name: str(value), **spark.conf.getAll}
    for setting in settings.items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which both sessions already share.
        with suppress(AnalysisException):
            cloned_session.conf.set(*setting)
    rows.createGlobalTempView(view_name)
    try:
        yield cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run an independent Spark action per item concurrently, so small jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
