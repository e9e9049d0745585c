"""Reassemble multiline CSV records without scanning each file sequentially.

Whether a line ends inside a quoted cell depends on whether it started inside one, so each line is
modelled as a state transition covering both cases. A hierarchical prefix scan composes transitions
within blocks of lines and then across blocks, so the block size bounds every window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.csv_text import ends_inside_quotes, split_cells
from starmart.model import FILE, POSITION
from starmart.operators.ordering import BLOCK_BITS, add_prefix_sum
from starmart.operators.shaping import union_by_name
from starmart.workspace import materialize


class UnclosedQuoteError(ValueError):
    """Raised when a multiline quoted cell is never closed at a comma or at the end of a line."""


def join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Merge each record that is split by line breaks inside quoted cells into a single row.

    A quote opens a quoted cell only at the start of the cell, and a record may span any number of
    lines. An unclosed cell would consume the following records, so it raises ``UnclosedQuoteError``.
    """
    spans_df = materialize(_find_multiline_spans(lines_df), "quoted-spans")
    if unclosed := spans_df.filter("closes IS NULL").orderBy(FILE, "opens").first():
        leading_df = lines_df.filter(
            (F.col(FILE) == unclosed[FILE]) & (F.col(POSITION) <= unclosed.opens)
        )
        raise UnclosedQuoteError(
            f"Line {leading_df.count()} of {unclosed[FILE]} leaves a quote open"
        )
    positions_df = spans_df.selectExpr(
        FILE, "opens", f"explode(sequence(opens, closes)) AS {POSITION}"
    )
    positions_df = materialize(positions_df, "split-records")
    sorted_lines_sql = f"sort_array(collect_list(struct({POSITION}, texto))).texto"
    merged_df = (
        lines_df.join(positions_df, [FILE, POSITION])
        .groupBy(FILE, "opens")
        .agg(F.expr(f"array_join({sorted_lines_sql}, chr(10)) AS texto"))
        .withColumnRenamed("opens", POSITION)
    )
    return union_by_name(
        [lines_df.join(positions_df, [FILE, POSITION], "anti"), merged_df]
    )


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Find where each multiline record ``opens`` and ``closes`` (null if not properly closed)."""
    continuation_sql = """concat('"', texto)"""
    transitions_df = lines_df.filter(F.col("texto").contains('"')).select(
        FILE,
        F.col(POSITION).alias("at"),
        ends_inside_quotes("texto").alias("if_outside"),
        ends_inside_quotes(continuation_sql).alias("if_inside"),
        split_cells(continuation_sql).isNotNull().alias("can_close"),
    )
    boundaries_df = _with_quote_states(
        materialize(transitions_df, "quoted-lines"), BLOCK_BITS
    ).filter("began != ended")
    return (
        add_prefix_sum(materialize(boundaries_df, "quote-edges"), "at", "1L", by=[FILE])
        .groupBy(FILE, F.expr("before DIV 2"))
        .agg(
            F.expr("min(at) AS opens"),
            F.expr("max(IF(began AND can_close, at, NULL)) AS closes"),
        )
        .select(FILE, "opens", "closes")
    )


def _with_quote_states(
    transitions_df: DataFrame, block_bits: Sequence[int]
) -> DataFrame:
    """Add flags for whether each line or block ``began`` and ``ended`` inside a quoted cell."""
    block_id = F.shiftright("at", block_bits[0]) if block_bits else F.lit(0)
    block_window = Window.partitionBy(FILE, "block").orderBy("at")
    # A transition preserves the state, toggles it or resets it to a constant. Only the toggles
    # since the last reset matter.
    reset_state = F.expr("IF(if_outside = if_inside, if_inside != flipped, NULL)")
    composed_df = (
        transitions_df.withColumn("block", block_id)
        .withColumn(
            "flipped",
            F.count_if(F.expr("if_outside > if_inside")).over(block_window) % 2 == 1,
        )
        .withColumn("fixed", F.last(reset_state, ignorenulls=True).over(block_window))
    )

    def get_end_state(start_state: Column) -> Column:
        return F.coalesce("fixed", start_state) != F.col("flipped")

    initial_state = F.lit(False)
    if block_bits:
        blocks_df = composed_df.groupBy(FILE, "block").agg(
            F.max_by(get_end_state(F.lit(False)), "at").alias("if_outside"),
            F.max_by(get_end_state(F.lit(True)), "at").alias("if_inside"),
        )
        block_states_df = _with_quote_states(
            blocks_df.withColumnRenamed("block", "at"), block_bits[1:]
        )
        initial_states_df = block_states_df.selectExpr(
            FILE, "at AS block", "began AS entered"
        )
        composed_df = composed_df.join(initial_states_df, [FILE, "block"])
        initial_state = F.col("entered")
    began_in_quotes = F.coalesce(
        F.lag("ended").over(block_window), initial_state
    ).alias("began")
    return composed_df.withColumn("ended", get_end_state(initial_state)).select(
        *transitions_df.columns, began_in_quotes, "ended"
    )
