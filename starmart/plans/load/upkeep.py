"""Table maintenance that preserves the data: schema upgrades, compaction and repartitioning."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import sum_money
from starmart.model import CALENDAR, FACTS, Table
from starmart.operators.shaping import conform_to_schema
from starmart.plans.load.dimensions import insert_dates
from starmart.sources.filesystem import FileSystem
from starmart.sources.snapshots import (
    Draft,
    Snapshot,
    open_snapshot,
    parse_partition_values,
    shallow_clone,
)
from starmart.workspace import new_output_path

log = logging.getLogger(__name__)

OLD_CALENDAR = "dim_tempo_antiga"
FACTS_BY_YEAR = FACTS.extended(ano="bigint")


def upgrade_layout(mart: Snapshot, table: Table) -> Snapshot:
    """Rewrite a table with an outdated schema, widening types and null-filling missing columns."""
    stored = mart.read_as_stored(table.name)
    outdated_cols = [
        column for column, t in table.types.items() if (column, t) not in stored.dtypes
    ]
    if not outdated_cols:
        return mart
    log.info("Upgrading %s of %s", ", ".join(outdated_cols), table.name)
    draft = Draft(mart)
    draft.replace(table, conform_to_schema(stored, table))
    return draft.publish()


def schema_upgrade(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Migrate a clone of the legacy calendar to the current schema, then insert the new dates."""
    source = open_snapshot(spark, location)
    legacy_snapshot = replace(
        source, folders={CALENDAR.name: source.folders_of(OLD_CALENDAR)}
    )
    mart = upgrade_layout(shallow_clone(legacy_snapshot, [CALENDAR], target), CALENDAR)
    return insert_dates(mart, source.read(CALENDAR)).read(CALENDAR)


def compact(mart: Snapshot, table_name: str) -> Snapshot:
    """Compact the many small folders left by appends and streaming loads into well-sized files.

    Facts stay partitioned by year. Other partitions are left untouched, such as the per-file fact
    partitions, which therefore remain replaceable.
    """
    candidates = [
        folder for folder in mart.folders_of(table_name) if _is_append_partition(folder)
    ]
    years = {parse_partition_values(folder).get("ano") for folder in candidates}
    return (
        _rewrite_folders(mart, table_name, candidates)
        if len(candidates) > len(years)
        else mart
    )


def partition_facts_by_year(mart: Snapshot) -> Snapshot:
    """Rewrite unpartitioned facts into year partitions, matching the layout that loads write."""
    unpartitioned = [
        folder
        for folder in mart.folders_of(FACTS.name)
        if not parse_partition_values(folder)
    ]
    return _rewrite_folders(mart, FACTS.name, unpartitioned) if unpartitioned else mart


def list_unreferenced_folders(mart: Snapshot) -> list[str]:
    """List folders left by failed loads and earlier versions that ``mart`` does not reference.

    Nothing is deleted. Deletion is safe once no load is running and no reader or shallow clone
    needs an earlier version, which only the mart's operator can confirm.
    """
    fs = FileSystem(mart.spark, mart.root)
    referenced = [folder for folders in mart.folders.values() for folder in folders]
    referenced_dirs = {
        folder.rsplit("/", len(parse_partition_values(folder)))[0]
        for folder in referenced
    }
    table_dirs = [f"{mart.root}/{name}" for name in mart.folders]
    data_dirs = (
        f"{table_dir}/{name}"
        for table_dir in table_dirs
        for name in fs.names(table_dir)
    )
    return sorted(folder for folder in data_dirs if folder not in referenced_dirs)


def write_by_year(facts: DataFrame, folder: str) -> DataFrame:
    """Write facts partitioned by ``ano`` and sorted by day, and return the table as written.

    This enables partition pruning on ``ano`` and statistics-based file skipping on ``sk_tempo``.
    Range partitioning also uses the fact key so that a skewed day can span several tasks.
    """
    (
        facts.repartitionByRange("sk_tempo", FACTS.key)
        .withColumn("ano", F.expr("sk_tempo DIV 10000"))
        .sortWithinPartitions("ano", "sk_tempo")
        .write.partitionBy("ano")
        .parquet(folder)
    )
    return facts.sparkSession.read.schema(FACTS_BY_YEAR.ddl).parquet(folder)


def fact_layout(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write facts by year to the new folder ``target`` for period reports; return yearly totals."""
    facts = open_snapshot(spark, location).read(FACTS)
    return (
        write_by_year(facts, target or new_output_path(spark, "facts-by-year"))
        .groupBy("ano")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("sk_tempo").alias("first_sk_tempo"),
            F.max("sk_tempo").alias("last_sk_tempo"),
            sum_money("receita_liquida").alias("receita_liquida"),
        )
    )


def _is_append_partition(folder: str) -> bool:
    return parse_partition_values(folder).keys() <= FACTS.parts.keys()


def _rewrite_folders(mart: Snapshot, table_name: str, folders: list[str]) -> Snapshot:
    df = replace(mart, folders={table_name: folders}).read_as_stored(table_name)
    table = Table(table_name, dict(df.dtypes))
    draft = Draft(mart)
    draft.folders[table_name] = sorted(
        set(mart.folders_of(table_name)).difference(folders)
    )
    if table_name == FACTS.name:
        repartitioned_df = df.repartitionByRange("sk_tempo", FACTS.key)
        draft.append(replace(table, parts=FACTS.parts), repartitioned_df)
    else:
        draft.append(table, df.hint("rebalance"))
    return draft.publish()
