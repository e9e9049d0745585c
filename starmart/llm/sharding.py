"""Shard assignment with Maglev consistent hashing.

Based on Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (2016). Slot
counts differ by at most one between shards, and adding or removing a shard moves few documents
between the other shards.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SLOTS = 65_537
# Capped because the lookup table is broadcast. This is enough for 20,000 shards.
MAX_SLOTS = 2_000_003


def build_lookup_table(shards: Iterable[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard for each slot. Shards claim their most preferred free slot round-robin."""
    shard_ids = sorted(set(shards))
    if not 0 < len(shard_ids) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"slots must be a prime from the number of shards to {MAX_SLOTS}"
        )
    table: list[int | None] = [None] * slots
    round_robin = cycle(
        [(shard, _slot_permutation(shard, slots)) for shard in shard_ids]
    )
    for shard, preferred_slots in islice(round_robin, slots):
        table[next(slot for slot in preferred_slots if table[slot] is None)] = shard
    return table


def assign_shards(
    docs: DataFrame, shards: Iterable[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add each row's ``slot``, a hash of its ``doc_id``, and that slot's ``shard``.

    Uses a broadcast join to avoid a shuffle. Rows with a null id are hashed by ``text``, which may
    also be null. Duplicate rows go to the same shard. Existing ``slot`` and ``shard`` columns are
    overwritten.
    """
    table = pa.table({"slot": range(slots), "shard": build_lookup_table(shards, slots)})
    slot_to_shard = docs.sparkSession.createDataFrame(table, "slot long, shard int")
    row_hash = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    with_slots = docs.drop("shard").withColumn("slot", F.pmod(row_hash, F.lit(slots)))
    return with_slots.join(F.broadcast(slot_to_shard), "slot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path`` and return the written data.

    Rows within a file are sorted by slot, which puts them in pseudorandom order. Large shards are
    split across multiple tasks.
    """
    sorted_rows = sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot", "doc_id"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return the shard's slot preference order. Any step covers all slots as ``slots`` is prime."""
    offset, skip = divmod(xxhash.xxh3_128_intdigest(str(shard).encode()), 1 << 64)
    start = offset % slots
    step = skip % (slots - 1) + 1
    return ((start + i * step) % slots for i in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
