"""Exact column statistics for any set of tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.shaping import union_by_name


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``data_type``, ``row_count``, ``non_null`` and ``distinct_values`` per table column.

    Values are unpivoted into rows with a column ID and one slot per data type. One aggregate then
    covers all columns, whereas separate distinct counts would copy whole rows once per column.
    """
    columns = [
        (table_name, *field) for table_name, df in tables.items() for field in df.dtypes
    ]
    distinct_types = dict.fromkeys(sql_type for *_, sql_type in columns)
    slots_by_type = {
        sql_type: f"_slot{index}" for index, sql_type in enumerate(distinct_types)
    }
    structs = {table_name: [] for table_name in tables}
    for column_id, (table_name, column, column_type) in enumerate(columns):
        values = {
            slot: f"CAST(NULL AS {sql_type})"
            for sql_type, slot in slots_by_type.items()
        }
        values |= {
            slots_by_type[column_type]: f"`{column}`",
            "filled": f"`{column}` IS NOT NULL",
        }
        fields_sql = ", ".join(f"{value} AS {slot}" for slot, value in values.items())
        structs[table_name].append(f"struct({column_id} AS number, {fields_sql})")
    unpivoted = union_by_name(
        df.selectExpr(f"inline(array({', '.join(structs[table_name])}))")
        for table_name, df in tables.items()
    )
    counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(filled, count, 0)) AS non_null"),
            F.expr("count_if(filled) AS distinct_values"),
        )
    )
    column_metadata = counts.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(F.lit([list(column) for column in columns])).alias(
            "number", "label"
        )
    )
    return column_metadata.join(counts, "number", "left").selectExpr(
        "label[0] AS table_name",
        "label[1] AS column_name",
        "label[2] AS data_type",
        *(f"coalesce({metric}, 0) AS {metric}" for metric in counts.columns[1:]),
    )
