"""I-Match fingerprints with randomized lexicons, implemented in pure Spark SQL.

Based on Kołcz, Chowdhury and Alspector, "Improved Robustness of Signature-Based Near-Replica
Detection via Lexicon Randomization" (2004). A signature is the hash of a text's sorted, distinct
terms within a lexicon, so order, case, punctuation, stop words and typos do not change it.

A fingerprint consists of the full-lexicon signature, a colon, and the signatures for ``CHAINS``
chains of nested random subsets. Regardless of text length, each chain has a subset with few enough
terms to be unaffected by a small edit.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.frames import filter_by_keys, stored

# Keep terms with a document frequency between 1 in 10,000 and 1 in 2.
IDF_BAND = (math.log(2), math.log(10_000))
CHAINS, SUBSETS_PER_CHAIN = 8, 6
# Fewer terms cannot identify a text reliably, so the full text is hashed instead.
MIN_TERMS = 5

# Term hashes are always odd. Every text also emits the empty term as a per-row sentinel.
_ROW_SENTINEL = 0

_CHAINS_SQL = f"""transform(sequence(1, {CHAINS}), chain -> aggregate(
    sequence(0, {SUBSETS_PER_CHAIN - 1}),
    array(terms),
    (subsets, step) -> concat(subsets, array(
        filter(subsets[step], term -> (hash(term, {CHAINS} * step + chain) & 3) = 0))),
    subsets -> array_join(transform(
        filter(slice(subsets, 2, {SUBSETS_PER_CHAIN}), subset -> size(subset) > 0),
        subset -> hex(shiftrightunsigned(xxhash64(subset), 32))), '.')))"""

_FINGERPRINT_SQL = f"""IF(size(terms) < {MIN_TERMS},
    concat(hex(text_hash), ':'),
    concat(hex(xxhash64(terms)), ':', array_join({_CHAINS_SQL}, '-')))"""


def build_idf_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashes of terms whose IDF, ``ln(rows / rows with the term)``, is in ``idf_band``.

    Terms that occur in only one row are excluded, since they are as likely to be typos as words.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    in_band = idf.between(*idf_band) & (F.col("count") > 1)
    doc_freq_df = _explode_terms(docs.select("text")).groupBy("term").count()
    sentinel_df = docs.sparkSession.range(1).select(F.lit(_ROW_SENTINEL))
    return stored(
        doc_freq_df.filter(in_band).select("term").union(sentinel_df), "lexicon"
    )


def fingerprint_texts(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keys`` and the ``fingerprint`` of its full ``text``.

    Terms are lowercased runs of letters and digits. Identical texts have identical fingerprints,
    and null text is treated as empty. Keys may be null or duplicated, and no other column is read.
    Input that is already partitioned by one of the keys is not shuffled again.
    """
    texts_df = docs.select(*keys, F.coalesce("text", F.lit("")).alias("text"))
    terms_df = _explode_terms(texts_df.withColumn("text_hash", F.xxhash64("text")))
    term_sets_df = (
        filter_by_keys(terms_df, F.col("term"), lexicon, "semi")
        .groupBy(*keys, "text_hash")
        .agg(
            F.sort_array(
                F.collect_set(F.nullif(F.col("term"), F.lit(_ROW_SENTINEL)))
            ).alias("terms"),
            F.count_if(F.col("term") == _ROW_SENTINEL).alias("rows"),
        )
    )
    fingerprints_df = term_sets_df.select(
        *keys, "rows", F.expr(_FINGERPRINT_SQL).alias("fingerprint")
    )
    return fingerprints_df.withColumn(
        "rows", F.expr("explode(sequence(1, rows))")
    ).drop("rows")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return 1 if the full signatures match, else the fraction of chains that share a signature."""

    def get_part(fingerprint: Column, side: int) -> Column:
        return F.substring_index(fingerprint, ":", side)

    def chains_overlap(left_chain: Column, right_chain: Column) -> Column:
        has_overlap = F.arrays_overlap(
            F.split(left_chain, r"\."), F.split(right_chain, r"\.")
        )
        return F.when(F.concat(left_chain, right_chain) != "", has_overlap)

    chains = (F.split(get_part(fingerprint, -1), "-") for fingerprint in (left, right))
    matches = F.array_compact(F.zip_with(*chains, chains_overlap))
    match_ratio = F.size(F.array_remove(matches, False)) / F.greatest(
        F.size(matches), F.lit(1)
    )
    return F.when(get_part(left, 1) == get_part(right, 1), 1.0).otherwise(match_ratio)


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode into one row per distinct term, replacing ``text`` with the term's hash."""
    padded_text = F.lower(F.concat(F.lit(" "), F.coalesce("text", F.lit(""))))
    term = F.explode(F.array_distinct(F.split(padded_text, r"[^\p{L}\p{M}\p{N}]+")))
    term_hash = F.expr(f"IF(term = '', {_ROW_SENTINEL}, hash(term) | 1)")
    return df.withColumn("term", term).drop("text").withColumn("term", term_hash)
