"""Insert-only merges and upserts that preserve existing surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.model import POSITION, Table
from starmart.operators.ordering import number_rows
from starmart.operators.shaping import union_by_name
from starmart.operators.sizing import fits_broadcast
from starmart.workspace import materialize


def last_key(existing: DataFrame, key: str) -> Column:
    """Return a scalar subquery for the maximum existing key, or 0 if there is none."""
    return existing.selectExpr(f"coalesce(max({key}), 0L)").scalar()


def unseen(
    incoming: DataFrame, existing: DataFrame, *key: str, few: bool = False
) -> DataFrame:
    """Return the rows of ``incoming`` (unique per key) whose key is not in ``existing``.

    Uses an outer join because the optimizer would push an anti join below the aggregate that
    deduplicated the keys, exposing it to skew. Set ``few`` if ``incoming`` is small and
    materialized, to filter ``existing`` to the incoming keys on read and avoid a full shuffle.
    """
    if few and fits_broadcast(incoming_keys := incoming.select(*key)):
        existing = existing.join(F.broadcast(incoming_keys), list(key), "semi")
    existing_keys = existing.selectExpr(*key, "true AS _stored")
    return (
        incoming.join(existing_keys, list(key), "left")
        .filter("_stored IS NULL")
        .drop("_stored")
    )


def get_new_members(
    incoming: DataFrame, existing: DataFrame, table: Table, *, few: bool = False
) -> DataFrame:
    """Return new members with surrogate keys following the existing maximum, in position order."""
    new_members = unseen(incoming, existing, table.natural_key, few=few)
    if not few:
        # Numbering reads its input twice. Materialize to avoid cleaning and joining it each time.
        new_members = materialize(new_members, "unseen-members")
    keyed = number_rows(
        new_members, POSITION, table.key, after=last_key(existing, table.key)
    )
    return keyed.select(table.columns)


def upsert_members(incoming: DataFrame, existing: DataFrame, table: Table) -> DataFrame:
    """Return every existing or incoming member with its latest values and the ``action`` taken.

    The action is ``inserted``, ``updated``, ``unchanged`` or ``absent`` (not in ``incoming``).
    """
    attributes = [column for column in table.columns[1:] if column != table.natural_key]
    updates = incoming.select(
        table.natural_key, F.struct(*attributes).alias("delivered")
    )
    old_values = F.struct(*attributes)
    new_values = F.col("delivered")
    action = F.when(new_values.isNull(), "absent").when(
        new_values == old_values, "unchanged"
    )
    merged = existing.join(updates, table.natural_key, "left").select(
        table.key,
        table.natural_key,
        F.coalesce(new_values, old_values).alias("latest"),
        action.otherwise("updated").alias("action"),
    )
    return union_by_name(
        [
            merged.select(table.key, table.natural_key, "latest.*", "action"),
            get_new_members(incoming, existing, table).withColumn(
                "action", F.lit("inserted")
            ),
        ]
    )
