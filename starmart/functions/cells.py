"""Parse spreadsheet text into typed values. Unparseable cells return null and never raise.

Each parser takes a column name. Values in the common format take a fast path of one regex match
and a direct cast; only the few remaining cells use the general fallback. Results do not depend on
the session's ANSI mode, time zone or date parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.model import AMOUNT, MONEY

WHITESPACE = r"\p{IsWhite_Space}"

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SLASH_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_replace(
        text, rf"^{WHITESPACE}++|(?<!{WHITESPACE}){WHITESPACE}++\z", ""
    )


def to_id(column: str) -> Column:
    """Parse a 64-bit integer: ``7``, ``7.0`` and `` 007`` return 7, and ``7.5`` returns null."""
    cell = _cast_to_string_sql(column)
    # Rounding preserves the significant digits only if the number is an integer.
    significant_digits = r"btrim(regexp_replace(number, r'[eE].*|\.', ''), '+-0')"
    exact_integer = _let_sql(
        "nearest",
        f"try_cast({_cast_to_decimal_sql('number', 'decimal(19,0)')} AS bigint)",
        f"IF({significant_digits} = btrim(CAST(nearest AS string), '-0'), nearest, NULL)",
    )
    return F.expr(rf"""
        CASE WHEN {cell} RLIKE r'^[ \t]*+[+-]?+\d{{1,18}}+ *+\z' THEN CAST({cell} AS bigint)
             ELSE {_let_sql("number", _extract_number_sql(cell), exact_integer)} END""")


def to_quantity(column: str) -> Column:
    """Parse a 32-bit integer, truncating toward zero: ``2.9`` returns 2 and ``-1.6`` returns -1."""
    cell = _cast_to_string_sql(column)
    # Shorten very long runs of nines so that rounding cannot carry into the integer part.
    shortened = f"regexp_replace({_extract_number_sql(cell)}, '(?<=[9.]{{13}})9', '0')"
    # Casting a decimal directly to int goes through a double, which can round up.
    integer_part = (
        f"try_cast({_cast_to_decimal_sql('number', 'decimal(38,27)')} DIV 1 AS int)"
    )
    return F.expr(
        rf"""
        CASE WHEN octet_length({cell}) = 1 AND {cell} BETWEEN '0' AND '9'
               OR {cell} RLIKE r'^[ \t]*+[+-]?+\d{{1,9}}+ *+\z' THEN CAST({cell} AS int)
             WHEN {cell} IS NOT NULL THEN {_let_sql("number", shortened, integer_part)} END"""
    )


def to_amount(column: str) -> Column:
    """Parse a price to six decimals, fixing the stray comma in ``41.,9``. ``1,5`` returns null."""
    cell = _cast_to_string_sql(column)
    return F.expr(
        rf"""
        CASE WHEN {cell} RLIKE r'^\d{{1,12}}+(?:\.,?+\d{{1,6}}+)?+\z'
             THEN CAST({_repair_decimal_separator_sql(cell)} AS {AMOUNT})
             ELSE {_let_sql("number", _extract_number_sql(_repair_decimal_separator_sql(cell)), _cast_to_decimal_sql("number", AMOUNT))} END"""
    )


def overflows_money_type(column: str) -> Column:
    """Check whether a price is a well-formed number that overflows the money type."""
    overflows = (
        f"number IS NOT NULL AND {_cast_to_decimal_sql('number', MONEY)} IS NULL"
    )
    return F.expr(
        _let_sql(
            "number",
            _extract_number_sql(
                _repair_decimal_separator_sql(_cast_to_string_sql(column))
            ),
            overflows,
        )
    )


def is_number(column: str) -> Column:
    """Check whether the raw, unrepaired cell is a valid number of any magnitude."""
    return F.expr(
        f"{_cast_to_string_sql(column)} RLIKE {_full_match_regex_sql(_NUMBER)}"
    )


def to_day(column: str) -> Column:
    """Parse a date from ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or month-first ``M/d/yyyy``."""
    cell = _cast_to_string_sql(column)
    iso_regex = _full_match_regex_sql(f"({_ISO_DATE})(?:{_TIME_OF_DAY})?")
    slash_regex = _full_match_regex_sql(_SLASH_DATE)
    return F.expr(rf"""try_cast(
        CASE WHEN {cell} RLIKE r'^{_ISO_DATE}\z' THEN {cell}
             WHEN {cell} RLIKE {iso_regex} THEN regexp_extract({cell}, {iso_regex}, 1)
             WHEN {cell} RLIKE {slash_regex} THEN regexp_replace({cell}, {slash_regex}, '$3-$1-$2')
        END AS date)""")


def to_month_first(column: str) -> Column:
    """Reformat day-first ``d/M/yyyy`` strings as ``M/d/yyyy``, leaving other values unchanged."""
    return F.expr(
        f"regexp_replace({_cast_to_string_sql(column)}, {_full_match_regex_sql(_SLASH_DATE)}, '$2/$1/$3')"
    )


def _cast_to_string_sql(column: str) -> str:
    return f"CAST(`{column.replace('`', '``')}` AS string)"


def _full_match_regex_sql(pattern: str) -> str:
    return rf"r'^{WHITESPACE}*+{pattern}{WHITESPACE}*+\z'"


def _repair_decimal_separator_sql(cell: str) -> str:
    return f"replace({cell}, '.,', '.')"


def _extract_number_sql(cell: str) -> str:
    extracted = f"regexp_extract({cell}, {_full_match_regex_sql(f'({_NUMBER})')}, 1)"
    return _let_sql("found", extracted, "IF(found = '', NULL, found)")


def _cast_to_decimal_sql(number: str, sql_type: str) -> str:
    """Build an exact decimal cast. The double only guards against extreme exponents."""
    magnitude = f"abs(CAST({number} AS double))"
    return f"""CASE WHEN {magnitude} < 1e-8 THEN CAST(0 AS {sql_type})
                    WHEN {magnitude} < 1e20 THEN try_cast({number} AS {sql_type}) END"""


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` to evaluate it once and keep generated code small."""
    return f"transform(array({value}), {name} -> {body})[0]"
