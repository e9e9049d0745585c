"""Tokenization and chunking of documents into pieces that fit a training sequence."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.ragged import (
    as_binaries,
    bounds_from_lengths,
    segment_ids_from_bounds,
    ranges,
)
from starmart.llm.word_encoder import Encoder, build_encoder
from starmart.llm.workers import (
    prepare_workers,
    release_memory,
    iter_batch_slices,
    sanitized_text,
)
from starmart.operators.sizing import estimated_bytes

SEQUENCE_LENGTH = 4_096
# Tasks with less input than this would spend most of their time encoding uncached words.
TASK_BYTES = 64 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and chunk to at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length``, and ``ids`` as little-endian
    uint32 values. A null or empty text yields one piece containing only ``end_id``. Duplicate rows
    and rows with null ids are chunked like any other. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    n_partitions = max(
        estimated_bytes(texts) // TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    chunk_fn = partial(
        _chunk_batches,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id,
        capacity,
    )
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.coalesce(min(n_partitions, 1 << 30)).mapInArrow(chunk_fn, schema)


def _chunk_batches(
    definition: str, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    )
    yield from map(
        partial(_chunk_batch, build_encoder(definition), end_id, capacity), sub_batches
    )
    release_memory()


def _chunk_batch(
    encode: Encoder, end_id: int, capacity: int, docs: pa.RecordBatch
) -> pa.RecordBatch:
    encoded = encode(docs["text"])
    token_ids = np.insert(
        encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
    )
    doc_bounds = encoded.offsets.to_numpy() + np.arange(len(docs) + 1)
    piece_counts = -(-np.diff(doc_bounds) // capacity)
    doc_idx = segment_ids_from_bounds(bounds_from_lengths(piece_counts))
    piece_idx = ranges(0, piece_counts)
    piece_bounds = np.append(doc_bounds[doc_idx] + piece_idx * capacity, doc_bounds[-1])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(piece_bounds),
            "ids": as_binaries(token_ids.astype("<u4", copy=False), 4 * piece_bounds),
        }
    )
