"""Mix sources to target weights using weighted fair queueing in pure Spark SQL.

Each source is a queue of documents in pseudorandom order. A document's virtual finish time is its
source's cumulative word count divided by the source's weight. The mix takes documents in order of
finish time up to the budget. Only sizes are sorted; document text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import stored
from starmart.llm.words import NON_WHITESPACE
from starmart.operators.lookup import lookup
from starmart.operators.ordering import add_running_totals

# Null-safe join key derived from the source name.
_QUEUE_KEY_SQL = "coalesce(concat('+', source), '')"


def add_size_and_shuffle_key(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the word count of ``text`` (0 if null), and ``ticket``, a seeded sort key."""
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(f"{NON_WHITESPACE}+")
    ).cast("long")
    return docs.withColumns(
        {"size": word_count, "ticket": F.xxhash64(F.lit(seed), "doc_id", "text")}
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked_sources = add_running_totals(
        sources, [F.asc_nulls_last("source")], {"place": F.lit(1)}
    )
    weight_index = (F.col("place") - 1) % len(weights)
    return ranked_sources.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    most_passes: int = 1,
) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` word count and queue cutoff.

    A budget of ``budget_share`` times the total word count is allocated by ``weight``. Targets are
    capped at ``most_passes`` times the source size, and the excess is redistributed by weight. Each
    source ends less than one of its documents from its target, and the mix stays within budget.

    Null is treated as its own source. Sources without a positive weight get no allocation, and
    multiple weights for a source are summed. ``sized_docs`` comes from
    ``add_size_and_shuffle_key`` and is read once.
    """
    queue_key = F.expr(_QUEUE_KEY_SQL).alias("queue")
    packets = sized_docs.groupBy(queue_key, "ticket").agg(F.sum("size").alias("size"))
    packets = add_running_totals(
        packets, ["queue", "ticket"], {"through": F.col("size")}
    )
    packets = stored(packets.drop("through_end"), "packets")
    queues = packets.groupBy("queue").agg(
        F.sum("size").alias("source_size"), F.expr("min(through - size) AS earlier")
    )
    queue_weights = weights.groupBy(queue_key).agg(F.sum("weight").alias("weight"))
    queues = stored(
        queues.join(queue_weights.filter("weight > 0"), "queue", "left"), "queues"
    )
    budget = budget_share * (queues.agg(F.sum("source_size")).first()[0] or 0)
    queues = _with_targets(queues, budget, most_passes)
    schedule = _schedule_packets(packets, queues, budget, most_passes)
    cutoffs = schedule.groupBy("queue").agg(
        F.max(F.struct("pass", "ticket")).alias("cut_off")
    )
    plan = queues.select("queue", "source_size", "target").join(
        cutoffs, "queue", "left"
    )
    return stored(plan, "mix")


def apply_mix(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` (times sampled) and ``taken`` (words sampled).

    Documents are sampled whole, including empty ones. Rows with the same ``doc_id``, ``source``
    and ``text`` share a ``ticket`` and are sampled together. Existing columns with the output names
    are overwritten, and ``queue`` and ``cut_off`` are dropped. The result does not depend on
    input partitioning.
    """
    keyed_docs = sized_docs.drop(*plan.columns).withColumn(
        "queue", F.expr(_QUEUE_KEY_SQL)
    )
    copies = F.expr("coalesce(cut_off.pass + int(ticket <= cut_off.ticket), 0)")
    mixed_docs = lookup(keyed_docs, plan, "queue", spread_by="ticket").withColumn(
        "copies", copies
    )
    return mixed_docs.withColumn("taken", F.col("size") * F.col("copies")).drop(
        "queue", "cut_off"
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Explode the output of ``apply_mix`` into one row per copy, with a zero-based ``pass``."""
    return mixed_docs.filter("copies > 0").withColumn(
        "pass", F.expr("explode(sequence(0, copies - 1))")
    )


def _with_targets(queues: DataFrame, budget: float, most_passes: int) -> DataFrame:
    """Add each source's ``target`` using weighted max-min fair allocation.

    Finds the words per unit of weight by trying each possible number of exhausted sources.
    """
    capacity = most_passes * F.col("source_size")
    weight = F.col("weight").cast("double")
    running_totals = add_running_totals(
        queues.filter("weight > 0"),
        [capacity / weight, "queue"],
        {"given": capacity, "dry": weight},
    )
    fair_share = (budget - F.col("given") + capacity) / (
        F.col("dry_end") - F.col("dry") + weight
    )
    words_per_weight = running_totals.agg(F.max(fair_share)).first()[0] or 0.0
    return queues.withColumn(
        "target", F.least(capacity, words_per_weight * F.coalesce(weight, F.lit(0)))
    )


def _schedule_packets(
    packets: DataFrame, queues: DataFrame, budget: float, most_passes: int
) -> DataFrame:
    """Schedule packets by finish time within the budget, stopping each source at its target."""
    candidates = (
        lookup(
            packets,
            queues.filter("weight > 0"),
            "queue",
            spread_by="ticket",
            how="inner",
        )
        .withColumn("pass", F.explode(F.lit(list(range(most_passes)))))
        .withColumn("sent", F.expr("pass * source_size + through - earlier"))
        .filter("sent - size < target OR sent <= target")
        .selectExpr("sent / weight AS finish", "queue", "pass", "ticket", "size")
    )
    sort_keys = ["finish", "queue", "pass", "ticket"]
    return add_running_totals(candidates, sort_keys, {"mixed": F.col("size")}).filter(
        F.col("mixed") <= budget
    )
