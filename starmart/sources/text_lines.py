"""Read text files in parallel splits as numbered lines (``ordem``, ``arquivo``, ``texto``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.model import FILE, POSITION
from starmart.operators.lookup import lookup
from starmart.sources.filesystem import escape_glob
from starmart.workspace import materialize


def read_lines(
    spark: SparkSession, directory: str, prefixes: Sequence[str]
) -> DataFrame:
    """Read the UTF-8 files in ``directory``, numbering lines from 1 across files in name order.

    Large files are read in splits. The scan is materialized so that each line's index within its
    split is stable. Its global position is then derived from the row counts of preceding splits.
    """
    prefix_pattern = ",".join(map(escape_glob, prefixes))
    raw_df = spark.read.text(
        escape_glob(directory), lineSep="\n", pathGlobFilter=f"{{{prefix_pattern}}}*"
    )
    lines_df = raw_df.selectExpr(
        f"url_decode(replace(_metadata.file_name, '+', '%2B')) AS {FILE}",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS texto",
    )
    lines_df = materialize(lines_df, "export-lines")
    splits_df = lines_df.groupBy(FILE, "split").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    # This unpartitioned window has only one row per input split.
    offset_sql = f"sum(size) OVER (ORDER BY {FILE}, split) - last AS shift"
    offsets_df = materialize(
        splits_df.selectExpr(FILE, "split", offset_sql), "export-splits"
    )
    joined_df = lookup(
        lines_df, offsets_df, (FILE, "split"), spread_by="place", how="inner"
    )
    return joined_df.selectExpr(f"place + shift AS {POSITION}", FILE, "texto")
