"""Export the mart as one denormalised table for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CALENDAR, CUSTOMERS, DIMENSIONS, FACTS, PRODUCTS, STORES
from starmart.plans.star import facts_with_flags, missing_flag
from starmart.sources.snapshots import open_snapshot
from starmart.workspace import new_output_path

WIDE_ATTRIBUTES = {
    CUSTOMERS: ["id_cliente", "genero"],
    PRODUCTS: ["id_produto", "nome_produto", "categoria", "marca"],
    STORES: ["id_loja", "cidade", "estado"],
    CALENDAR: ["data"],
}


def wide_sales_export(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write every fact with its dimension attributes to ``target``, which must not exist yet.

    Facts with no matching customer, product, store or date are kept, so totals match the mart's.
    """
    missing_count_sql = " + ".join(
        f"int({missing_flag(table)})" for table in DIMENSIONS
    )
    wide_df = facts_with_flags(
        open_snapshot(spark, location), WIDE_ATTRIBUTES
    ).selectExpr(
        FACTS.key,
        *(column for columns in WIDE_ATTRIBUTES.values() for column in columns),
        "qtd_liquida",
        "receita_liquida",
        "lucro_bruto",
        f"{missing_count_sql} AS missing_dimensions",
    )
    target = target or new_output_path(spark, "wide-sales")
    wide_df.write.parquet(target)
    return spark.read.schema(wide_df.schema).parquet(target)
