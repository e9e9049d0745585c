"""Column type and date format inference for exports without a schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cells import (
    to_month_first,
    is_number,
    to_amount,
    to_day,
    to_id,
    trim_whitespace,
)
from starmart.functions.csv_text import cell_value
from starmart.model import FILE
from starmart.sources.exports import Delivery, open_delivery

# Maps each date format to a SQL predicate that matches valid dates in that format.
DATE_FORMATS = {
    "yyyy-MM-dd": "month_first AND cell NOT RLIKE '[:/]'",
    "yyyy-MM-dd HH:mm:ss": "month_first AND contains(cell, ':')",
    "M/d/yyyy": "month_first AND contains(cell, '/')",
    "d/M/yyyy": "day_first AND contains(cell, '/')",
}

# Prices are often whole numbers, so infer an integer type only if fractions are as rare as typos.
MIN_TYPE_MATCH_SHARE = 0.98


def infer_export_schema(
    spark: SparkSession, folder: str, min_share: float = 0.8
) -> DataFrame:
    """Infer the type of each named column in each export from all of its values.

    ``strict_type`` is the narrowest of ``bigint``, ``decimal``, ``date``, ``boolean`` and
    ``string`` that fits every raw value. One malformed value makes that ``string``, so
    ``inferred_type`` requires only ``min_share`` of the values to match after price cleaning, and
    ``unreadable`` counts those that would fail to parse. Date columns report their most common
    ``date_format``; slash-separated dates are month-first unless more of them parse as day-first.
    """
    delivery = open_delivery(spark, folder)
    min_matches = f"{min_share} * non_null"
    inferred_type_sql = f"""
        CASE WHEN wholes >= {min_matches} AND wholes >= {MIN_TYPE_MATCH_SHARE} * numerals THEN 'bigint'
             WHEN numerals >= {min_matches} THEN 'decimal'
             WHEN dates >= {min_matches} THEN 'date'
             WHEN truths >= {min_matches} THEN 'boolean'
             ELSE 'string' END"""
    columns = delivery.files.selectExpr(
        "*", "posexplode(names) AS (place, column_name)"
    )
    return (
        columns.filter("column_name IS NOT NULL")
        .join(_count_type_matches(delivery), ["header_at", "place"], "left")
        .withColumn("inferred_type", F.expr(inferred_type_sql))
        .selectExpr(
            FILE,
            "kind",
            "place + 1 AS column_position",
            "column_name",
            "coalesce(non_null, 0) AS non_null",
            """CASE non_null WHEN wholes THEN 'bigint' WHEN numbers THEN 'decimal'
                             WHEN dates THEN 'date' WHEN truths THEN 'boolean'
                             ELSE 'string' END AS strict_type""",
            "inferred_type",
            "IF(inferred_type = 'date', date_format, NULL) AS date_format",
            """coalesce(non_null - CASE inferred_type WHEN 'bigint' THEN wholes
                                                      WHEN 'decimal' THEN numerals
                                                      WHEN 'date' THEN dates
                                                      WHEN 'boolean' THEN truths END,
                        0) AS unreadable""",
        )
    )


def _count_type_matches(delivery: Delivery) -> DataFrame:
    """Count the values that parse as each type, per file and column."""
    cells = delivery.records().selectExpr(
        "header_at", "posexplode(cells) AS (place, cell)"
    )
    # Values repeat heavily, so classify each distinct value only once.
    value_counts = (
        cells.filter(cell_value("cell").isNotNull()).groupBy(*cells.columns).count()
    )
    classified = value_counts.withColumn("swapped", to_month_first("cell")).withColumns(
        {
            "whole": to_id("cell").isNotNull(),
            "numeric": is_number("cell"),
            "amount": to_amount("cell").isNotNull(),
            "month_first": to_day("cell").isNotNull(),
            "day_first": to_day("swapped").isNotNull(),
            "truth": trim_whitespace("cell").rlike(r"(?i)^(true|false)\z"),
        }
    )
    format_counts_sql = ", ".join(
        f"struct({_count_cells_sql(condition)} AS cells, {-rank} AS preference, '{name}' AS name)"
        for rank, (name, condition) in enumerate(DATE_FORMATS.items())
    )
    return classified.groupBy("header_at", "place").agg(
        F.expr("sum(count) AS non_null"),
        F.expr(f"{_count_cells_sql('whole')} AS wholes"),
        F.expr(f"{_count_cells_sql('numeric')} AS numbers"),
        F.expr(f"{_count_cells_sql('numeric OR amount')} AS numerals"),
        F.expr(
            f"greatest({_count_cells_sql('month_first')}, {_count_cells_sql('day_first')}) AS dates"
        ),
        F.expr(f"{_count_cells_sql('truth')} AS truths"),
        F.expr(f"array_max(array({format_counts_sql})).name AS date_format"),
    )


def _count_cells_sql(condition: str) -> str:
    return f"sum(IF({condition}, count, 0))"
