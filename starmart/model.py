"""Table definitions for the data mart and the raw extracts that feed it.

Table and column names are in Portuguese because the downstream dashboards depend on them:
``sk_`` marks a surrogate key and ``id_`` a natural key from the source systems.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame

AMOUNT = "decimal(19,6)"
MONEY = "decimal(15,2)"
TOTAL = "decimal(25,2)"

# Lineage columns: a record's unique position in its delivery, and its source file.
POSITION = "ordem"
FILE = "arquivo"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints. The first column is its primary key.

    ``parts`` maps each partition column, in directory order, to its SQL expression.
    """

    name: str
    types: Mapping[str, str]
    natural_key: str | None = None
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)
    parts: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def extended(self, **types: str) -> "Table":
        """Return a copy with extra columns, which readers of the original definition do not see."""
        return replace(self, types={**self.types, **types})


class TableSource(Protocol):
    """A source of tables, such as a stored snapshot or a delivery of CSV exports."""

    def read(self, table: Table) -> DataFrame: ...


CUSTOMERS = Table(
    "dim_cliente",
    {
        "sk_cliente": "bigint",
        "id_cliente": "bigint",
        "nome_cliente": "string",
        "genero": "string",
        "data_nascimento": "date",
    },
    natural_key="id_cliente",
    optional=("genero", "data_nascimento"),
    max_lengths={"nome_cliente": 150, "genero": 20},
)

PRODUCTS = Table(
    "dim_produto",
    {
        "sk_produto": "bigint",
        "id_produto": "bigint",
        "nome_produto": "string",
        "categoria": "string",
        "marca": "string",
        "preco_unitario": MONEY,
        "custo_unitario": MONEY,
    },
    natural_key="id_produto",
    optional=("categoria", "marca", "preco_unitario", "custo_unitario"),
    max_lengths={"nome_produto": 150, "categoria": 100, "marca": 100},
)

STORES = Table(
    "dim_loja",
    {
        "sk_loja": "bigint",
        "id_loja": "bigint",
        "nome_loja": "string",
        "cidade": "string",
        "estado": "string",
        "pais": "string",
    },
    natural_key="id_loja",
    optional=("nome_loja", "cidade", "estado", "pais"),
    max_lengths={"nome_loja": 150, "cidade": 100, "estado": 100, "pais": 100},
)

CALENDAR = Table(
    "dim_tempo",
    {
        "sk_tempo": "bigint",
        "data": "date",
        "ano": "int",
        "mes": "int",
        "dia": "int",
        "trimestre": "int",
        "nome_dia_semana": "string",
        "nome_mes": "string",
        "semestre": "string",
        "nome_trimestre": "string",
    },
    natural_key="data",
    max_lengths={
        "nome_dia_semana": 20,
        "nome_mes": 20,
        "semestre": 20,
        "nome_trimestre": 20,
    },
)

SALE_TYPES = {
    "sk_cliente": "bigint",
    "sk_produto": "bigint",
    "sk_loja": "bigint",
    "sk_tempo": "bigint",
    "qtd_vendida": "int",
    "qtd_devolvida": "int",
    "qtd_liquida": "int",
    "preco_unitario": MONEY,
    "custo_unitario": MONEY,
    "receita_bruta": MONEY,
    "valor_devolvido": MONEY,
    "receita_liquida": MONEY,
    "custo_total": MONEY,
    "lucro_bruto": MONEY,
}

SALE_DEFAULTS = {"qtd_devolvida": 0}

FACTS = Table(
    "fato_vendas",
    {"sk_venda": "bigint", **SALE_TYPES},
    defaults=SALE_DEFAULTS,
    parts={"ano": "sk_tempo DIV 10000"},
)

# Composite key shared by all line items of a store visit.
VISIT_KEY = ("sk_cliente", "sk_loja", "sk_tempo")

# Fact rows without an ``sk_venda``, keyed by the position of their source record.
PRICED_SALES = Table(
    "vendas_calculadas", {POSITION: "bigint", **SALE_TYPES}, defaults=SALE_DEFAULTS
)

MEMBER_TABLES = (CUSTOMERS, PRODUCTS, STORES)
DIMENSIONS = (*MEMBER_TABLES, CALENDAR)
MART_TABLES = (*DIMENSIONS, FACTS)


def _make_raw_table(name: str, *columns: str) -> Table:
    return Table(
        name, {POSITION: "bigint", **dict.fromkeys(columns, "string")}, optional=columns
    )


RAW_CUSTOMERS = _make_raw_table(
    "raw_clientes", "id_cliente", "nome_completo", "genero", "data_de_nacimento"
)
RAW_PRODUCTS = _make_raw_table(
    "raw_produtos",
    "id_produto",
    "nome_produto",
    "categoria",
    "marca",
    "preco_unit",
    "custo_unit",
)
RAW_STORES = _make_raw_table("raw_lojas", "id_loja", "cidade", "estado", "pais")
RAW_SALES = _make_raw_table(
    "raw_vendas",
    FILE,
    "data_venda",
    "id_cliente",
    "id_produto",
    "id_loja",
    "qtd_vendida",
    "qtd_devolvida",
    "preco_unitario",
)
RAW_TABLES = (RAW_CUSTOMERS, RAW_PRODUCTS, RAW_STORES, RAW_SALES)

# A delivery of CSV files combined into one table, with one row per line.
EXPORT_LINES = _make_raw_table("export_lines", FILE, "texto")
