"""Lookup joins that tolerate skewed join keys, including null keys.

A lookup table within ``spark.sql.autoBroadcastJoinThreshold`` is broadcast. A larger one uses a
shuffle join: hot keys are salted across all partitions, and only the matching lookup rows are
replicated. A stream's hot keys are not known in advance, so every key is salted across a few
partitions.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frequent import MIN_SHARE, find_frequent_values
from starmart.operators.shaping import union_by_name
from starmart.operators.sizing import fits_broadcast, get_shuffle_partitions

type Key = str | tuple[str, ...]

_SALT = "_salt"
# Use several salts per partition to smooth out uneven hash distribution.
_SALTS_PER_PARTITION = 4
_STREAM_SALTS = 16


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Key, *, spread_by: Key, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, the side with fewer rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. ``spread_by`` names columns of ``df`` that
    vary within a key. The salt is derived from them, so it is deterministic across task retries.
    """
    return lookup_each(df, {on: lookup_df}, spread_by=spread_by, how=how)


def lookup_each(
    df: DataFrame,
    lookups_by_key: Mapping[Key, DataFrame],
    *,
    spread_by: Key,
    how: str = "left",
    probe: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Apply several lookup joins, detecting all their hot keys in at most one extra pass.

    If ``df`` is expensive to compute, ``probe`` can supply a cheaper DataFrame with a similar key
    distribution for that pass. It affects only the query plan, never the result.
    """
    lookups = {
        _key_columns(key): lookup_df for key, lookup_df in lookups_by_key.items()
    }
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not fits_broadcast(lookup_df)
    ]
    num_partitions = get_shuffle_partitions(df.sparkSession)
    needs_probe = shuffle_keys and not df.isStreaming
    hot_hashes = (
        _find_hot_key_hashes(probe() if probe else df, shuffle_keys, num_partitions)
        if needs_probe
        else {}
    )
    for key, lookup_df in lookups.items():
        if key not in shuffle_keys:
            df = df.join(F.broadcast(lookup_df), list(key), how)
        elif df.isStreaming:
            df = _salted_join(
                df, lookup_df, key, F.lit(_STREAM_SALTS), _key_columns(spread_by), how
            )
        elif hot_hashes[key]:
            is_hot = _key_hash(df, key).isin(hot_hashes[key])
            num_salts = F.when(is_hot, _SALTS_PER_PARTITION * num_partitions).otherwise(
                1
            )
            df = _salted_join(
                df, lookup_df, key, num_salts, _key_columns(spread_by), how
            )
        else:
            df = df.join(lookup_df, list(key), how)
    return df


def lookup_in_blocks(
    df: DataFrame, lookups_by_key: Mapping[str, DataFrame], tasks: int
) -> DataFrame:
    """Repartition a materialized ``df`` by ``block`` and left-join tables with one row per key.

    The rows are shuffled once, however many tables are too large to broadcast: each block receives
    only the rows it references from those tables. A hot key is therefore looked up once per block,
    and the block size bounds every window partition.
    """
    large_lookups = {
        key: lookup_df
        for key, lookup_df in lookups_by_key.items()
        if not fits_broadcast(lookup_df)
    }
    block_lookups = (
        df.select("block", key).distinct().join(large_lookups[key], key)
        for key in large_lookups
    )
    combined = union_by_name(
        [df.withColumn("_is_row", F.lit(True)), *block_lookups]
    ).repartition(tasks, "block")
    for key, lookup_df in large_lookups.items():
        key_window = Window.partitionBy(key, "block")
        value_columns = (column for column in lookup_df.columns if column != key)
        combined = combined.withColumns(
            {column: F.max(column).over(key_window) for column in value_columns}
        )
    small_lookups = {
        key: lookup_df
        for key, lookup_df in lookups_by_key.items()
        if key not in large_lookups
    }
    return lookup_each(
        combined.filter("_is_row").drop("_is_row"), small_lookups, spread_by="block"
    )


def _find_hot_key_hashes(
    df: DataFrame, keys: Sequence[tuple[str, ...]], num_partitions: int
) -> dict[tuple[str, ...], list[int]]:
    """Return up to 2,000 hashes per join key, for the values that would fill half a partition."""
    keys_by_alias = {f"_{index}": key for index, key in enumerate(keys)}
    hashes = df.select(
        [_key_hash(df, key).alias(alias) for alias, key in keys_by_alias.items()]
    )
    hot_hashes = {key: [] for key in keys}
    frequent = find_frequent_values(
        hashes, list(keys_by_alias), max(0.5 / num_partitions, MIN_SHARE)
    )
    for row in frequent.filter(
        F.col("estimated_rows") > _SALTS_PER_PARTITION * num_partitions
    ).collect():
        hot_hashes[keys_by_alias[row.column_name]].append(row.value)
    return hot_hashes


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: tuple[str, ...],
    num_salts: Column,
    spread_by: tuple[str, ...],
    how: str,
) -> DataFrame:
    num_salts = num_salts.cast("bigint")
    salted = df.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*key, _SALT], how).drop(_SALT)


def _key_hash(df: DataFrame, key: tuple[str, ...]) -> Column:
    """Hash the join key using the column types of ``df``, so both sides hash identically."""
    return F.xxhash64(
        *(F.col(column).cast(df.schema[column].dataType) for column in key)
    )


def _key_columns(key: Key) -> tuple[str, ...]:
    return (key,) if isinstance(key, str) else tuple(key)
