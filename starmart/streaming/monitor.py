"""Streaming data quality metrics for each sales file: unparsable values and out-of-order dates.

A file can be too large for one task, so it is not scanned sequentially. Instead, segments of the
file are aggregated independently and then merged. Merging two adjacent segments needs only one more
comparison: the last date of the first against the first date of the second. A file's stored row is
treated as its earliest segment.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.model import FILE, POSITION, RAW_SALES, Table
from starmart.operators.ordering import BLOCK_BITS
from starmart.operators.shaping import union_by_name
from starmart.plans.transform.facts import ID_COLUMNS, cast_sales_columns
from starmart.sources.snapshots import Draft, Snapshot, open_snapshot, shallow_clone
from starmart.streaming.ingestion import arriving_records, caught_up, start_stream

COUNT_COLUMNS = ("records", "bad_dates", "bad_ids", "bad_prices")

FILE_HEALTH = Table(
    "saude_arquivos",
    {
        FILE: "string",
        **dict.fromkeys(COUNT_COLUMNS, "bigint"),
        "backward_steps": "bigint",
        "max_step_days": "int",
    },
)
_FILE_SEGMENTS = FILE_HEALTH.extended(ordem="bigint", first_day="date", last_day="date")


def start_delivery_monitor(
    sales: DataFrame, mart: Snapshot, interval: str | None = None
) -> StreamingQuery:
    """Start updating ``FILE_HEALTH``. Each file's records must arrive in position order."""
    return start_stream(
        sales, mart, "delivery-monitor", _update_file_health, interval=interval
    )


def stream_delivery_monitor(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Return per-file invalid record counts, and the count and max size of backward date jumps."""
    mart = shallow_clone(open_snapshot(spark, location), [], target)
    query = start_delivery_monitor(arriving_records(spark, location, RAW_SALES), mart)
    return caught_up(query, mart).read_or_empty(FILE_HEALTH)


def _update_file_health(draft: Draft, batch: DataFrame) -> None:
    segments_df = cast_sales_columns(
        batch, FILE, "data_venda", *ID_COLUMNS, "preco_unitario"
    ).selectExpr(
        FILE,
        POSITION,
        "1 AS records",
        "int(data_venda IS NULL) AS bad_dates",
        f"int({' OR '.join(f'{column} IS NULL' for column in ID_COLUMNS)}) AS bad_ids",
        "int(preco_unitario IS NULL) AS bad_prices",
        "0 AS backward_steps",
        "0 AS max_step_days",
        "data_venda AS first_day",
        "data_venda AS last_day",
    )
    shift = 0
    for bits in BLOCK_BITS:
        shift += bits
        segments_df = _merge_segments(segments_df, F.shiftright(POSITION, shift))
    existing_df = draft.base.read_or_empty(_FILE_SEGMENTS)
    draft.replace(
        _FILE_SEGMENTS,
        _merge_segments(union_by_name([existing_df, segments_df]), F.lit(0)),
    )


def _merge_segments(segments_df: DataFrame, block_id: Column) -> DataFrame:
    """Merge the segments into one per file and ``block_id``."""
    block_window = Window.partitionBy(FILE, "block").orderBy(POSITION)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    backward_days = F.datediff(
        F.last("last_day", ignorenulls=True).over(preceding_window), "first_day"
    )
    date_filter_sql = "FILTER (WHERE first_day IS NOT NULL)"
    return (
        segments_df.withColumn("block", block_id)
        .withColumn("step_back", backward_days)
        .groupBy(FILE, "block")
        .agg(
            *(F.expr(f"sum({column}) AS {column}") for column in COUNT_COLUMNS),
            F.expr("sum(backward_steps) + count_if(step_back > 0) AS backward_steps"),
            F.expr("max(greatest(max_step_days, step_back)) AS max_step_days"),
            F.expr(f"min({POSITION}) AS {POSITION}"),
            F.expr(f"min_by(first_day, {POSITION}) {date_filter_sql} AS first_day"),
            F.expr(f"max_by(last_day, {POSITION}) {date_filter_sql} AS last_day"),
        )
        .drop("block")
    )
