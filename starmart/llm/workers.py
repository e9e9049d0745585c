"""Helpers for running vectorized text kernels on executors, in batches of a few megabytes."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import starmart
from starmart.llm.words import utf8_bytes
from starmart.sources.filesystem import FileSystem
from starmart.workspace import new_output_path

BATCH_BYTES = 3 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

type Kernel = Callable[[pa.Array], pa.StructArray]

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def annotate(
    docs: DataFrame, kernel: Kernel, output_schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Apply ``kernel`` to ``text`` and add or overwrite the columns in ``output_schema``.

    The kernel receives whole texts in batches of about ``batch_bytes``, with nulls replaced by
    empty strings. No other column leaves the JVM, and there is no shuffle.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(output_schema)

    @F.arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                kernel(batch[batch_slice])
                for batch_slice in iter_batch_slices(batch, batch_bytes)
            )
        release_memory()

    # Wrap the UDF in explode so that a downstream filter does not evaluate it a second time.
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    result_df = docs.withColumn(
        temp_col, F.explode(F.array(apply_kernel(sanitized_text())))
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in schema.names}
    ).drop(temp_col)


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about ``batch_bytes`` bytes each, without splitting any text."""
    starts = np.unique(utf8_bytes(texts)[1][:-1] // batch_bytes, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def release_memory() -> None:
    """Release unused Arrow memory to the OS, as the worker outlives the task and is often idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed there.

    Also set an Arrow batch size suited to long texts, unless the session already has one.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(starmart.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    staging_dir = new_output_path(spark, "package")
    fs = FileSystem(spark, staging_dir)
    zip_path = fs.qualify(f"{staging_dir}/{Path(staging_dir).name}.zip")
    fs.create_bytes(zip_path, zip_buffer.getvalue())
    fs.remove_on_exit(staging_dir)
    spark.sparkContext.addPyFile(zip_path)
    _prepared_contexts.add(spark.sparkContext)
