"""Restate existing facts with late-arriving data that was missing at load time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cells import to_amount
from starmart.model import FACTS, POSITION, PRODUCTS, RAW_PRODUCTS
from starmart.operators.lookup import lookup
from starmart.operators.ordering import first_per_key
from starmart.operators.shaping import conform_to_schema
from starmart.plans.load.facts import facts_by_layout
from starmart.plans.transform.dimensions import filter_valid_ids
from starmart.sources.snapshots import Draft, Snapshot, open_snapshot, shallow_clone
from starmart.workspace import materialize, scratch_scope

# Rewritten facts carry a restatement flag and their previous profit. Reports read neither column.
AUDIT_COLUMNS = {"restated": "boolean", "lucro_anterior": FACTS.types["lucro_bruto"]}

RESTATED_MEASURES = {
    "custo_unitario": "cost",
    "custo_total": "qtd_liquida * cost",
    "lucro_bruto": "receita_liquida - qtd_liquida * cost",
}


@scratch_scope()
def restate_costs(mart: Snapshot, product_records: DataFrame) -> Snapshot:
    """Backfill zero-cost facts with the cost from the product master data and recompute profit.

    The cost comes from the product's first record, provided it parses and is at least half a cent.
    Fact keys and all other columns are preserved. Nothing is written if no fact needs restating.
    """
    first_records = first_per_key(
        filter_valid_ids(product_records, "id_produto"), ["id_produto"], POSITION
    )
    costs = first_records.select("id_produto", to_amount("custo_unit").alias("cost"))
    costs = costs.filter("round(cost, 2) != 0").join(mart.read(PRODUCTS), "id_produto")
    costs = materialize(costs.select("sk_produto", "cost"), "costs")
    zero_cost_keys = (
        mart.read(FACTS).filter("custo_unitario = 0").select("sk_produto").distinct()
    )
    if zero_cost_keys.join(costs, "sk_produto").isEmpty():
        return mart
    corrections = {
        c: F.expr(f"IF(restated, {sql}, {c})") for c, sql in RESTATED_MEASURES.items()
    }
    draft = Draft(mart)
    draft.folders[FACTS.name] = []
    for layout, snapshot in facts_by_layout(mart).items():
        facts = (
            lookup(snapshot.read(layout), costs, "sk_produto", spread_by=FACTS.key)
            .selectExpr("*", "custo_unitario = 0 AND cost IS NOT NULL AS restated")
            .withColumns({"lucro_anterior": F.col("lucro_bruto"), **corrections})
        )
        audit_layout = layout.extended(**AUDIT_COLUMNS)
        draft.append(audit_layout, conform_to_schema(facts, audit_layout))
    return draft.publish()


def restate_missing_costs(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Backfill missing costs in a clone of the fact table; return the restated rows as written."""
    source = open_snapshot(spark, location)
    before = shallow_clone(source, [FACTS, PRODUCTS], target)
    after = restate_costs(before, source.read(RAW_PRODUCTS))
    restated = after.added_since(before, FACTS.extended(**AUDIT_COLUMNS)).filter(
        "restated"
    )
    return restated.select(
        FACTS.key, "sk_produto", "sk_tempo", *RESTATED_MEASURES, "lucro_anterior"
    )
