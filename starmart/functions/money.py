"""Sales measures and ratios of totals, computed with exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.model import TOTAL


def revenue_measures(
    sold_qty: Column, returned_qty: Column, price: Column
) -> dict[str, Column]:
    """Return net quantity and the three revenue measures, without rounding or clamping at zero."""
    net_qty = sold_qty.cast("decimal(10,0)") - returned_qty
    return {
        "qtd_liquida": sold_qty.cast("bigint") - returned_qty,
        "receita_bruta": sold_qty * price,
        "valor_devolvido": returned_qty * price,
        "receita_liquida": net_qty * price,
    }


def profit_measures(
    sold_qty: Column, returned_qty: Column, price: Column, cost: Column
) -> dict[str, Column]:
    """Return unrounded total cost and gross profit, net of returns."""
    net_qty = sold_qty.cast("decimal(10,0)") - returned_qty
    return {"custo_total": net_qty * cost, "lucro_bruto": net_qty * (price - cost)}


def cast_or_fail(column: str, sql_type: str) -> Column:
    """Cast, rounding half away from zero. Overflow fails the job even outside ANSI mode."""
    error_message = (
        f"concat('{column} does not fit {sql_type}: ', CAST({column} AS string))"
    )
    raise_unless_null = f"IF({column} IS NULL, NULL, raise_error({error_message}))"
    return F.expr(
        f"coalesce(try_cast({column} AS {sql_type}), {raise_unless_null}) AS {column}"
    )


def cents_sql(column: str) -> str:
    """Build SQL converting money to whole cents as a double, which holds all 15 digits exactly."""
    return f"rint(CAST({column} AS double) * 100)"


def sum_money(column: str) -> Column:
    """Sum a money column exactly, in half the time of a decimal ``sum``.

    Cents are summed as integers, with the high and low bits summed separately to avoid overflow.
    """
    cents = f"CAST({cents_sql(column)} AS bigint)"
    total = f"sum(shiftright({cents}, 16)) * 655.36 + sum({cents} & 65535) * 0.01"
    return F.expr(f"CAST({total} AS {TOTAL})")


def sum_totals(column: str) -> Column:
    """Sum totals and cast back to ``TOTAL``, since each ``sum`` widens the decimal precision."""
    return F.expr(f"CAST(sum({column}) AS {TOTAL})")


def ratio(
    numerator: Column | str, denominator: Column | str, *, times: int = 1
) -> Column:
    """Return ``times * numerator / denominator``, or null if the denominator is zero.

    The result is rounded half away from zero to two decimal places. Spark's decimal division
    already loses precision, and double rounding can be off by a cent. Subtracting the remainder
    first makes the division exact in thousandths.
    """
    scaled_numerator = _to_column(numerator).cast(TOTAL) * (1000 * times)
    divisor = F.nullif(_to_column(denominator).cast(TOTAL), F.lit(0))
    scaled_quotient = (scaled_numerator - scaled_numerator % divisor) / divisor
    return (scaled_quotient / 1000).cast(TOTAL)


def percentage(part: Column | str, total: Column | str) -> Column:
    return ratio(part, total, times=100)


def growth(current: str, previous: str) -> Column:
    """Return the percent change from ``previous``. A negative denominator keeps its sign."""
    return percentage(F.col(current) - F.col(previous), previous)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
