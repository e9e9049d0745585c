"""Iterative proportional fitting of row and column factors for a table with missing cells."""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.workspace import materialize

TOLERANCE = 1e-11
MAX_SWEEPS = 1000
ANDERSON_HISTORY_SIZE = 60


def fit_margins(
    cells: DataFrame, row_key: str, column_key: str, count_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: a row factor times a column factor, matching the margins of ``count_col``.

    Counts must be positive. ``column_key`` must have low cardinality, such as calendar months;
    there may be any number of rows. Uses iterative proportional fitting, where each sweep is one
    aggregation over the rows and only the column factors are carried between sweeps.
    """
    cells = materialize(cells, "cells")
    margins = sorted(cells.groupBy(column_key).sum(count_col).collect())
    if not margins:
        return cells.withColumn(output_col, F.lit(None).cast("double"))
    labels, totals = zip(*margins)
    column_idx = (
        F.array_position(F.lit(list(labels)), F.col(column_key)).cast("int") - 1
    )
    indexed_df = cells.withColumn("_at", column_idx)
    # Rows with the same observed columns can be aggregated and fitted as a single row.
    patterns = (
        indexed_df.groupBy(row_key)
        .agg(
            F.expr("sort_array(collect_list(_at)) AS columns"),
            F.sum(count_col).alias("total"),
        )
        .groupBy("columns")
        .agg(F.sum("total").alias("total"))
    )
    sweep = partial(
        _sweep, materialize(patterns, "patterns"), np.array(totals, dtype=float)
    )
    factor = F.expr(
        f"{_factors_sql(find_fixed_point(sweep, np.zeros(len(labels))))}[_at]"
    )
    row_window = Window.partitionBy(row_key)
    fitted = F.sum(count_col).over(row_window) * factor / F.sum(factor).over(row_window)
    return indexed_df.withColumn(output_col, fitted).drop("_at")


def find_fixed_point(
    sweep: Callable[[np.ndarray], tuple[np.ndarray, float]], point: np.ndarray
) -> np.ndarray:
    """Find a fixed point of ``sweep`` using Anderson acceleration.

    ``sweep`` returns an improved point and the loss at its input. Plain iteration takes thousands
    of sweeps when few rows connect the columns, while extrapolating from past sweeps takes dozens.
    If a step increases the loss, backtracking shrinks it until it no longer does.
    """
    results, residuals, best_loss = [], [], np.inf
    for _ in range(MAX_SWEEPS):
        result, loss = sweep(point)
        if np.abs(result - point).max() < TOLERANCE:
            return result
        if loss > best_loss + 1e-13:
            point = results[-1] + (point - results[-1]) / 4
            continue
        best_loss = loss
        results = [*results[-ANDERSON_HISTORY_SIZE:], result]
        residuals = [*residuals[-ANDERSON_HISTORY_SIZE:], result - point]
        point = result
        if len(residuals) > 1:
            weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residuals[-1])[0]
            correction = weights @ np.diff(results, axis=0)
            point = result - correction / max(1.0, np.abs(correction).max() / 5)
    raise ArithmeticError(f"The margins did not balance within {MAX_SWEEPS} sweeps")


def _sweep(
    patterns: DataFrame, column_totals: np.ndarray, log_factors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the row factors given the column factors, then refit the column factors."""
    mass_sql = f"aggregate(columns, 0D, (so_far, at) -> so_far + {_factors_sql(log_factors)}[at])"
    sums_df = (
        patterns.selectExpr("*", f"{mass_sql} AS mass")
        .selectExpr("*", "explode(columns) AS at")
        .groupBy("at")
        .agg(
            F.expr("sum(total / mass)"), F.expr("sum(total * ln(mass) / size(columns))")
        )
    )
    _, row_factor_sums, losses = np.array(sorted(sums_df.collect())).T
    loss = (losses.sum() - column_totals @ log_factors) / column_totals.sum()
    return np.log(column_totals / row_factor_sums), loss


def _factors_sql(log_factors: np.ndarray) -> str:
    return (
        f"array({', '.join(f'{factor!r}D' for factor in np.exp(log_factors).tolist())})"
    )
