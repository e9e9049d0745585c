"""Profile and validate the export files of a delivery before loading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.csv_text import cell_value, cell_value_sql
from starmart.model import EXPORT_LINES, FILE, POSITION
from starmart.sources.exports import open_delivery
from starmart.workspace import new_output_path


def extract_and_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count of each export kind and the non-null count of each of its columns."""
    delivery = open_delivery(spark, folder).require_every_kind()
    cells = delivery.records().selectExpr(
        "header_at", "posexplode(cells) AS (place, cell)"
    )
    cell_counts = cells.groupBy("header_at", "place").agg(
        F.count("*").alias("cells"), F.count(cell_value("cell")).alias("non_null")
    )
    header_columns = delivery.files.selectExpr(
        "kind", "header_at", "posexplode(names) AS (place, column_name)"
    )
    # Every record has a cell at index 0, so counting those cells gives the record count.
    column_stats = (
        header_columns.join(cell_counts, ["header_at", "place"], "left")
        .groupBy("kind", "column_name")
        .agg(
            F.expr("coalesce(sum(cells) FILTER (WHERE place = 0), 0) AS records"),
            F.expr("coalesce(sum(non_null), 0) AS non_null"),
        )
    )
    record_count = F.sum("records").over(Window.partitionBy("kind"))
    return column_stats.withColumn("records", record_count).filter(
        "column_name IS NOT NULL"
    )


def check_export_files(
    spark: SparkSession, folder: str, quarantine_path: str | None = None
) -> DataFrame:
    """Report record and malformed line counts, missing columns and pass/fail status per file.

    Malformed lines are written with their file name and position to ``quarantine_path``, which
    must not exist yet.
    """
    delivery = open_delivery(spark, folder)
    quarantine_path = quarantine_path or new_output_path(spark, "malformed-lines")
    delivery.malformed_lines().write.parquet(quarantine_path)
    malformed_stats = (
        spark.read.schema(EXPORT_LINES.ddl)
        .parquet(quarantine_path)
        .groupBy(FILE)
        .agg(
            F.count("*").alias("malformed_lines"),
            F.min(POSITION).alias("first_malformed"),
        )
    )
    line_counts = delivery.data_lines().groupBy(FILE).agg(F.count("*").alias("lines"))
    return (
        delivery.files.join(line_counts, FILE, "left")
        .join(malformed_stats, FILE, "left")
        .fillna(0, ["lines", "malformed_lines"])
        .join(delivery.missing_columns(), FILE)
        .withColumn("missing_columns", F.array_join("missing", "|"))
        .selectExpr(
            FILE,
            "kind",
            "lines - malformed_lines AS records",
            "malformed_lines",
            "first_malformed",
            "missing_columns",
            "missing_columns = '' AND malformed_lines = 0 AS passed",
        )
    )


def drop_blank_structure(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Drop preambles, unnamed columns and blank records; report kept and dropped counts per file.

    Retained records are written to ``target/status=kept`` with their file, position and a map from
    column name to value. ``target/status=blank`` holds the positions of the dropped records.
    """
    delivery = open_delivery(spark, folder)
    files = delivery.files.filter("names IS NOT NULL").selectExpr(
        "*",
        "array_compact(names) AS kept_names",
        "array_compact(transform(names, (name, at) -> IF(name IS NULL, NULL, at))) AS kept_places",
    )
    kept_cells_sql = (
        f"transform(kept_places, place -> {cell_value_sql('get(cells, place)')})"
    )
    records = (
        delivery.records(files)
        .withColumn("cells", F.expr(kept_cells_sql))
        .withColumn("filled", F.expr("exists(cells, cell -> cell IS NOT NULL)"))
        .selectExpr(
            FILE,
            POSITION,
            "IF(filled, map_from_arrays(kept_names, cells), NULL) AS cells",
            "IF(filled, 'kept', 'blank') AS status",
        )
    )
    target = target or new_output_path(spark, "tidy-exports")
    records.write.partitionBy("status").parquet(target)
    status_counts = (
        spark.read.schema(records.schema)
        .parquet(target)
        .groupBy(FILE)
        .pivot("status", ["kept", "blank"])
        .count()
    )
    return files.join(status_counts, FILE, "left").selectExpr(
        FILE,
        "array_join(kept_names, '|') AS kept_columns",
        "size(names) - size(kept_names) AS dropped_columns",
        "coalesce(kept, 0) AS kept_records",
        "coalesce(blank, 0) AS blank_records",
    )
