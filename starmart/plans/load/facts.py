"""Steps shared by all sales loads: prepare facts, assign surrogate keys and append the rows.

Each load publishes the high-water mark of ``sk_venda``, so the next load does not have to scan the
fact table for it and the keys of replaced facts are never reused.
"""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.model import CALENDAR, FACTS, FILE, POSITION, PRICED_SALES, Table
from starmart.operators.constraints import beyond_range, refuse_if_broken
from starmart.operators.merge import unseen
from starmart.operators.ordering import number_in_blocks, rank_in_block
from starmart.operators.shaping import conform_to_schema
from starmart.plans.transform.dimensions import build_calendar
from starmart.plans.transform.facts import (
    LOADABLE_PREDICATE,
    ParsedSales,
    compute_measures,
    resolve_sales_in_blocks,
)
from starmart.sources.snapshots import Draft, Snapshot
from starmart.workspace import default_setting, materialize

log = logging.getLogger(__name__)

# Source file names can contain arbitrary characters, so partition by a hash of the name.
FILE_PART = f"xxhash64({FILE})"
FACTS_BY_FILE = replace(
    FACTS.extended(arquivo="string"), parts={"file": FILE_PART, **FACTS.parts}
)

# Tracks the sales files loaded into the mart and whether their facts are partitioned by file.
LOADED_FILES = Table(
    "arquivos_carregados",
    {FILE: "string", "records": "bigint", "fact_rows": "bigint", "by_file": "boolean"},
)
LAST_KEY_PROPERTY = f"last-key:{FACTS.name}"

# A task keeps up to this many partition writers open before falling back to a sort-based write.
MAX_CONCURRENT_WRITERS = 64
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def prepare_sales(
    records: ParsedSales, key_maps: Mapping[str, DataFrame], calendar: DataFrame
) -> dict[Table, DataFrame]:
    """Return the rows to load: dates missing from ``calendar``, numbered facts and per-file counts.

    Key resolution and ranking share one shuffle. A single pass over the result computes the
    dates, the range checks and the block sizes that turn ranks into a gapless ``number``.
    """
    resolved = resolve_sales_in_blocks(records, key_maps)
    ranked = resolved.withColumn(
        "rank", rank_in_block(POSITION, F.expr(LOADABLE_PREDICATE))
    )
    sales = compute_measures(materialize(ranked, "resolved-sales", compact=True))
    downcast_cols = [
        column for column, t in sales.dtypes if FACTS.types.get(column, t) != t
    ]
    # Use only counts: an aggregate that collects values would force Spark to sort all the sales.
    summary = sales.groupBy(
        "block", FILE, "data_venda", F.expr(LOADABLE_PREDICATE).alias("loadable")
    ).agg(
        F.count("*").alias("records"),
        *(
            F.expr(beyond_range(name, FACTS.types[name])).alias(name)
            for name in downcast_cols
        ),
    )
    overflows = Observation()
    overflow_sums = (
        F.expr(f"sum(IF(loadable, {name}, 0)) AS {name}") for name in downcast_cols
    )
    summary = materialize(summary.observe(overflows, *overflow_sums), "sales-summary")
    refuse_if_broken(
        (FACTS.name, name, "range", overflows.get[name]) for name in downcast_cols
    )

    staging_schema = PRICED_SALES.extended(arquivo="string", block="bigint", rank="int")
    facts = conform_to_schema(sales.filter(LOADABLE_PREDICATE), staging_schema)
    block_sizes = (
        summary.filter("loadable").groupBy("block").agg(F.sum("records").alias("size"))
    )
    return {
        CALENDAR: unseen(
            build_calendar(summary.select("data_venda")), calendar, CALENDAR.key
        ),
        FACTS: number_in_blocks(facts, POSITION, block_sizes, "number", rank="rank"),
        LOADED_FILES: summary.groupBy(FILE).agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(IF(loadable, records, 0)) AS fact_rows"),
        ),
    }


def add_facts(
    draft: Draft, pending: Mapping[Table, DataFrame], layout: Table = FACTS
) -> None:
    """Append prepared facts to their year partitions, continuing ``sk_venda`` without gaps.

    The ``FACTS_BY_FILE`` layout also partitions by source file, for ``delete_facts_for_files``.
    """
    files = pending[LOADED_FILES].withColumn("by_file", F.lit(layout is FACTS_BY_FILE))
    totals = (F.zeroifnull(F.sum(column)) for column in ("fact_rows", "records"))
    fact_count, record_count = draft.append(LOADED_FILES, files).agg(*totals).first()
    log.info(
        "%d of %d sales have a readable date and known ids", fact_count, record_count
    )
    last_key = _last_fact_key(draft)
    keyed_facts = pending[FACTS].withColumn(FACTS.key, F.col("number") + last_key)
    with default_setting(
        keyed_facts, CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS
    ) as facts:
        draft.append(layout, facts)
    draft.marks[LAST_KEY_PROPERTY] = last_key + fact_count


def delete_facts_for_files(draft: Draft, files: DataFrame) -> None:
    """Drop the per-file fact partitions for the names in ``files``, without reading other facts."""
    file_hashes = files.selectExpr(f"collect_set({FILE_PART})").first()[0]
    draft.drop_parts(FACTS, "file", file_hashes)
    if LOADED_FILES.name in draft.base.folders:
        draft.replace(
            LOADED_FILES, draft.base.read(LOADED_FILES).join(files, FILE, "anti")
        )


def facts_by_layout(mart: Snapshot) -> dict[Table, Snapshot]:
    """Return one snapshot with only the facts partitioned by file, and one with only the rest."""
    return {
        FACTS_BY_FILE: mart.keeping(
            FACTS, lambda partition_values: "file" in partition_values
        ),
        FACTS: mart.keeping(
            FACTS, lambda partition_values: "file" not in partition_values
        ),
    }


def _last_fact_key(draft: Draft) -> int:
    """Return the highest key assigned, scanning the facts only if no high-water mark is stored."""
    if LAST_KEY_PROPERTY in draft.marks or FACTS.name not in draft.base.folders:
        return draft.marks.get(LAST_KEY_PROPERTY, 0)
    return draft.base.read(FACTS).agg(F.zeroifnull(F.max(FACTS.key))).first()[0]
