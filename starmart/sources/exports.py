"""Read spreadsheet CSV exports as string records tagged with their source file and position.

Each file has its own header, so files of the same kind may have reordered, extra or missing
columns. Parsing is distributed: regardless of a file's size, only its first few lines are
collected into a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.cells import to_month_first
from starmart.functions.csv_text import cell_value, parse_column_names, split_cells
from starmart.model import (
    EXPORT_LINES,
    FILE,
    POSITION,
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_SALES,
    RAW_STORES,
    Table,
)
from starmart.operators.lookup import lookup
from starmart.operators.ordering import top_per_group
from starmart.operators.shaping import prevent_filter_pushdown, union_by_name
from starmart.operators.sizing import repartition_small_input
from starmart.sources.filesystem import FileSystem
from starmart.sources.quoted_lines import join_quoted_lines
from starmart.sources.text_lines import read_lines
from starmart.workspace import materialize, run_concurrently

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class MissingExportError(FileNotFoundError):
    """Raised when a delivery has no file for a required export kind."""


class IncompleteDeliveryError(MissingExportError):
    """Raised when a delivery is missing required ``columns`` or export ``kinds``."""

    def __init__(self, columns: Mapping[str, Sequence[str]], kinds: Sequence[str]):
        self.columns, self.kinds = columns, kinds
        errors = [f"{file} lacks {', '.join(names)}" for file, names in columns.items()]
        errors += [f"there is no {kind} file" for kind in kinds]
        super().__init__(f"The delivery was refused: {'; '.join(errors)}")


@dataclass(frozen=True)
class ExportKind:
    """File name prefix, column-to-header mapping and parsing options for one kind of export.

    With ``day_first``, slash-separated dates in the ``dates`` columns are converted on read, so
    extracted records are always month-first. With ``multiline``, a quoted cell may span lines.
    """

    name: str
    prefix: str
    table: Table
    headers: Mapping[str, str]
    stand_ins: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    preamble_lines: int = 0
    dates: tuple[str, ...] = ()
    day_first: bool = False
    multiline: bool = False

    def place_of(self, header: str) -> Column:
        """Return the index of ``header`` in ``names``, falling back to its alias, then to null."""
        candidates = [header, self.stand_ins.get(header, header)]
        positions = (
            F.nullifzero(F.array_position("names", name))
            for name in dict.fromkeys(candidates)
        )
        return F.coalesce(*positions).cast("int") - 1

    def missing_headers(self) -> Column:
        """Return the required headers missing from ``names``, or null for another ``kind``."""
        required = (name for name in self.headers.values() if name not in self.optional)
        missing = (F.when(self.place_of(name).isNull(), name) for name in required)
        return F.when(F.col("kind") == self.name, F.array_compact(F.array(*missing)))


# Header names match the spelling in the source spreadsheets exactly.
CUSTOMER_EXPORT = ExportKind(
    name="clientes",
    prefix="clientes",
    table=RAW_CUSTOMERS,
    headers={
        "id_cliente": "Id Cliente",
        "nome_completo": "Nome Completo",
        "genero": "Genero",
        "data_de_nacimento": "Data de Nacimento",
    },
    dates=("data_de_nacimento",),
)
PRODUCT_EXPORT = ExportKind(
    name="produtos",
    prefix="produtos",
    table=RAW_PRODUCTS,
    headers={
        "id_produto": "Id Produto",
        "nome_produto": "Nome Produto",
        "categoria": "Categoria",
        "marca": "Marca",
        "preco_unit": "Preço Unit.",
        "custo_unit": "Custo Unit.",
    },
)
STORE_EXPORT = ExportKind(
    name="lojas",
    prefix="lojas",
    table=RAW_STORES,
    headers={
        "id_loja": "Id Loja",
        "cidade": "Cidade",
        "estado": "Estado",
        "pais": "Pais",
    },
    stand_ins={"Cidade": "Localidade"},
    optional=("Estado", "Pais"),
    preamble_lines=3,
)
SALES_EXPORT = ExportKind(
    name="vendas",
    prefix="vendas",
    table=RAW_SALES,
    headers={
        "data_venda": "Data Venda",
        "id_cliente": "Id Cliente",
        "id_produto": "Id Produto",
        "id_loja": "Id Loja",
        "qtd_vendida": "Qtd. Vendida",
        "qtd_devolvida": "Qtd. Devolvida",
        "preco_unitario": "Preco Unitario",
    },
    dates=("data_venda",),
)
EXPORT_KINDS = (CUSTOMER_EXPORT, PRODUCT_EXPORT, STORE_EXPORT, SALES_EXPORT)


class Delivery:
    """Reader for exports of the given kinds in ``lines_df`` (``ordem``, ``arquivo``, ``texto``).

    ``files`` has one row per export file: ``arquivo``, ``kind``, the header position ``header_at``
    and the column ``names``, which are null if the file has no parsable header.
    """

    def __init__(self, lines_df: DataFrame, kinds: Sequence[ExportKind] = EXPORT_KINDS):
        self.kinds = tuple(kinds)
        self._lines = lines_df
        self._kept: dict[Table, DataFrame] = {}
        self.files = materialize(self._find_headers(), "export-headers")

    def require_every_kind(self) -> "Delivery":
        """Raise ``MissingExportError`` unless there is a file of each kind."""
        if missing := [f"{kind.prefix}*" for kind in self._absent_kinds()]:
            raise MissingExportError(
                f"The delivery has no file named {' or '.join(missing)}"
            )
        return self

    def require(self, check_columns: bool) -> "Delivery":
        """Validate that every export kind and, optionally, every required column is present."""
        if not check_columns:
            return self.require_every_kind()
        columns = dict(
            self.missing_columns().filter("size(missing) > 0").orderBy(FILE).collect()
        )
        kinds = [kind.name for kind in self._absent_kinds()]
        if columns or kinds:
            raise IncompleteDeliveryError(columns, kinds)
        return self

    def missing_columns(self) -> DataFrame:
        """Return one row per file, listing its ``missing`` required headers."""
        missing = F.coalesce(*(kind.missing_headers() for kind in self.kinds))
        return self.files.select(FILE, missing.alias("missing"))

    def keep(self, *tables: Table) -> "Delivery":
        """Materialize ``tables`` for jobs that reuse them or need accurate size statistics."""
        spark = self._lines.sparkSession
        self._kept |= run_concurrently(
            spark, lambda t: materialize(self.read(t), t.name), tables
        )
        return self

    def read(self, table: Table) -> DataFrame:
        """Read all source files for ``table`` as string columns, aligned by header name."""
        if table in self._kept:
            return self._kept[table]
        (kind,) = (kind for kind in self.kinds if kind.table is table)
        index_cols = {
            f"_{column}_at": kind.place_of(name)
            for column, name in kind.headers.items()
        }
        files_df = self.files.filter(F.col("kind") == kind.name).withColumns(index_cols)
        cells = (
            cell_value(f"get(cells, _{column}_at)").alias(column)
            for column in kind.headers
        )
        records_df = self.records(files_df, [kind]).select(POSITION, FILE, *cells)
        if kind.day_first:
            records_df = records_df.withColumns(
                {column: to_month_first(column) for column in kind.dates}
            )
        return records_df

    def data_lines(
        self, files_df: DataFrame | None = None, kinds: Sequence[ExportKind] = ()
    ) -> DataFrame:
        """Return the non-blank lines after each header, joined with their file's metadata."""
        files_df = (self.files if files_df is None else files_df).withColumn(
            "width", F.array_size("names")
        )
        lines_df = self._lines.filter(
            _matches_export_kinds(kinds or self.kinds)
        ).filter("trim(texto) != ''")
        lines_df = repartition_small_input(lines_df, POSITION)
        joined_df = lookup(
            lines_df,
            files_df.drop("names", "kind"),
            FILE,
            spread_by=POSITION,
            how="inner",
        )
        return joined_df.filter(f"{POSITION} > header_at AND width IS NOT NULL")

    def records(
        self, files_df: DataFrame | None = None, kinds: Sequence[ExportKind] = ()
    ) -> DataFrame:
        """Return the well-formed data lines, with the raw text replaced by unquoted ``cells``."""
        lines_df = self.data_lines(files_df, kinds).withColumn(
            "cells", split_cells("texto")
        )
        return prevent_filter_pushdown(lines_df.drop("texto")).filter(
            "array_size(cells) <= width"
        )

    def malformed_lines(self) -> DataFrame:
        """Return the data lines that have invalid quoting or more cells than their header."""
        is_well_formed = F.array_size(split_cells("texto")) <= F.col("width")
        return (
            self.data_lines()
            .filter(~is_well_formed.eqNullSafe(True))
            .select(EXPORT_LINES.columns)
        )

    def _absent_kinds(self) -> list[ExportKind]:
        present_kinds = self.files.agg(F.collect_set("kind")).first()[0]
        return [kind for kind in self.kinds if kind.name not in present_kinds]

    def _find_headers(self) -> DataFrame:
        # Rank blank lines separately so each file's first line is always retained. A byte order
        # mark is stripped only from that line, and stripping it may leave one more blank line.
        lines_df = self._lines.filter(_matches_export_kinds(self.kinds)).selectExpr(
            "*", "trim(texto) = '' AS blank"
        )
        max_lines = max(kind.preamble_lines for kind in self.kinds) + 2
        first_lines_df = top_per_group(
            lines_df, [FILE, "blank"], [POSITION], max_lines, "rank"
        )
        strip_bom_sql = f"""transform(lines, (line, index) -> struct(
            line.{POSITION} AS at,
            IF(index = 0, regexp_replace(line.texto, '^{BYTE_ORDER_MARK}', ''), line.texto) AS text
        ))"""
        non_blank_lines = F.expr(
            f"filter({strip_bom_sql}, line -> trim(line.text) != '')"
        )
        header_index = F.coalesce(
            *(F.when(_matches_export_kinds([k]), k.preamble_lines) for k in self.kinds)
        )
        return (
            first_lines_df.groupBy(FILE)
            .agg(
                F.expr(f"sort_array(collect_list(struct({POSITION}, texto))) AS lines")
            )
            .withColumn("header", F.get(non_blank_lines, header_index))
            .withColumn("names", parse_column_names(split_cells("header.text")))
            .withColumn(
                "kind",
                F.coalesce(
                    *(F.when(_matches_export_kinds([k]), k.name) for k in self.kinds)
                ),
            )
            .selectExpr(FILE, "kind", "header.at AS header_at", "names")
        )


def open_delivery(
    spark: SparkSession, directory: str, kinds: Sequence[ExportKind] = EXPORT_KINDS
) -> Delivery:
    """Open the exports in ``directory`` from ``export_lines.parquet`` if present, else from CSV."""
    fs = FileSystem(spark, str(directory))
    parquet_path = f"{directory}/{EXPORT_LINES.name}.parquet"
    if fs.exists(parquet_path):
        lines_df = spark.read.schema(EXPORT_LINES.ddl).parquet(parquet_path)
    elif fs.exists(str(directory)):
        lines_df = read_lines(spark, str(directory), [kind.prefix for kind in kinds])
    else:
        raise MissingExportError(f"There is no folder {directory}")
    if multiline_kinds := [kind for kind in kinds if kind.multiline]:
        allows_multiline = _matches_export_kinds(multiline_kinds)
        lines_df = union_by_name(
            [
                lines_df.filter(~allows_multiline),
                join_quoted_lines(lines_df.filter(allows_multiline)),
            ]
        )
    return Delivery(lines_df, kinds)


def _matches_export_kinds(kinds: Sequence[ExportKind]) -> Column:
    return reduce(or_, (F.col(FILE).startswith(kind.prefix) for kind in kinds))
