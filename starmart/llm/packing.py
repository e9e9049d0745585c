"""Bin packing of document pieces into training sequences with an island-model genetic algorithm.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so all pools have a
similar length distribution. Several islands optimize each pool. Between epochs, a shuffle migrates
each island's best packing to the next island. Each pool uses the best packing across its islands.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.frames import stored, materialize_with_row_keys
from starmart.llm.grouping_ga import Island
from starmart.llm.pieces import SEQUENCE_LENGTH
from starmart.llm.workers import prepare_workers
from starmart.operators.ordering import add_running_totals

_PACKING_COLUMN_TYPES = {
    "pool": "long",
    "island": "long",
    "lengths": "array<long>",
    "bins": "array<long>",
    "n_bins": "long",
    "evenness": "long",
    "elite": "boolean",
}


@dataclass(frozen=True)
class SearchConfig:
    """Search budget for packing. Each pool leaves half a sequence unused on average."""

    pool_size: int = 8_192
    islands: int = 4
    population: int = 4
    epochs: int = 3
    children_per_epoch: int = 25
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row from ``tokenize_and_chunk``.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. No pool uses more
    sequences than best-fit decreasing would. Duplicate pieces are packed separately. Length ties
    are broken by ``doc_id`` and ``piece`` for determinism. Empty input returns no rows.
    """
    prepare_workers(pieces.sparkSession)
    pieces = materialize_with_row_keys(pieces.drop("sequence_id", "offset"), "pieces")
    has_valid_length = F.col("length").between(0, capacity)
    n_pieces, n_valid = pieces.agg(F.count("*"), F.count_if(has_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 0 to {capacity}"
        )
    n_pools = max(1, math.ceil(n_pieces / config.pool_size))
    sort_keys = [F.desc("length"), "doc_id", "piece", "row_key"]
    sizes = pieces.select("row_key", "doc_id", "piece", F.col("length").cast("long"))
    pooled = add_running_totals(sizes, sort_keys, {"turn": F.lit(1)}).selectExpr(
        "row_key",
        "length",
        f"(turn - 1) % {n_pools} AS pool",
        f"(turn - 1) DIV {n_pools} AS item",
    )
    pooled = stored(pooled, "pools")
    lengths = F.sort_array(F.collect_list("length"), asc=False).alias("lengths")
    best_packings = _evolve_packings(
        pooled.groupBy("pool").agg(lengths), capacity, config
    )
    bins = best_packings.select("pool", F.posexplode("bins").alias("item", "bin"))
    end_offset = F.sum("length").over(Window.partitionBy("pool", "bin").orderBy("item"))
    assignments = pooled.join(bins, ["pool", "item"]).select(
        "row_key",
        (F.col("pool") * config.pool_size + F.col("bin")).alias("sequence_id"),
        (end_offset - F.col("length")).alias("offset"),
    )
    return pieces.join(assignments, "row_key").drop("row_key")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _evolve_packings(
    pools: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return each ``pool`` with the ``bins`` of the best packing found across its islands."""
    packings = pools.withColumn("bins", F.lit(None).cast("array<long>"))
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _PACKING_COLUMN_TYPES.items()
    )
    destinations = f"sequence(0L, {config.islands - 1})"
    for epoch in range(config.epochs):
        islands = packings.withColumn("island", F.expr(f"explode({destinations})"))
        evolve = _make_epoch_function(capacity, config, epoch)
        packings = islands.groupBy("pool", "island").applyInArrow(evolve, schema)
        destinations = (
            f"IF(elite, array(island, (island + 1) % {config.islands}), array(island))"
        )
    best_bins = F.min(F.struct("n_bins", "evenness", "bins"))["bins"].alias("bins")
    return packings.filter("elite").groupBy("pool").agg(best_bins)


def _make_epoch_function(
    capacity: int, config: SearchConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def evolve(table: pa.Table) -> pa.Table:
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        # Row order is nondeterministic; sort so that a retried task produces the same offspring.
        genomes = sorted(table["bins"].drop_null().to_numpy(), key=np.ndarray.tobytes)
        population = list(map(island.packing, genomes)) or island.founders(
            config.population
        )
        survivors = island.evolve(
            population, config.population, config.children_per_epoch
        )
        rows = [
            (pool_id, island_id, lengths, p.bins, *p.cost, p is survivors[0])
            for p in survivors
        ]
        return pa.table(
            [list(column) for column in zip(*rows)], list(_PACKING_COLUMN_TYPES)
        )

    return evolve
