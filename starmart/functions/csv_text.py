"""Parse cells and column names from individual lines of a CSV export.

Spark's CSV reader aligns columns across files by position, silently repairs malformed quoting and
does not report source line numbers. These expressions parse raw lines to avoid those problems.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.cells import trim_whitespace

# Strings that spreadsheets and data tools use for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_CELL_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def split_cells(line: str) -> Column:
    """Split a line into unquoted cells, or return null if a quoted cell is malformed."""
    return F.expr(rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             WHEN {line} RLIKE r'^(?>{_CELL_PATTERN})(?:,(?>{_CELL_PATTERN}))*+\z' THEN transform(
                 regexp_extract_all(concat(',', {line}), r',({_CELL_PATTERN})', 1),
                 cell -> IF(startswith(cell, '"'),
                            replace(substr(cell, 2, length(cell) - 2), '""', '"'),
                            cell))
        END""")


def ends_inside_quotes(line: str) -> Column:
    """Check whether an otherwise well-formed line ends in an unclosed quoted cell."""
    return F.expr(line).rlike(rf'^\uFEFF?+(?:(?>{_CELL_PATTERN}),)*+"(?:[^"]++|"")*+\z')


def cell_value(cell: str) -> Column:
    """Return the value of the SQL expression ``cell``, converting null tokens to null."""
    return F.expr(cell_value_sql(cell))


def cell_value_sql(cell: str) -> str:
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"IF({cell} IN ({tokens}), NULL, {cell})"


def parse_column_names(header_cells: Column | str) -> Column:
    """Return trimmed header names, with null for empty, placeholder or already seen names."""
    names = F.transform(header_cells, lambda cell: trim_whitespace(cell))
    return F.transform(
        names,
        lambda name, index: F.when(
            (name != "")
            & ~name.startswith("Unnamed")
            & (F.array_position(names, name) == index + 1),
            name,
        ),
    )
