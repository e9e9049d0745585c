"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the corpus directory. All but
the last return the ``documents`` columns with their values unchanged; other columns are dropped.
Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from starmart.llm.frames import materialize_and_clean_up
from starmart.llm.jobs import build_packing_manifest, plan_standard_mix
from starmart.llm.language import fit_language_model, identify_languages
from starmart.llm.mixing import apply_mix, explode_copies, add_size_and_shuffle_key
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import (
    fit_quality_model,
    classify_quality,
    add_rule_statistics,
)

# Low enough to keep a document that mixes three known languages.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are mostly in a language not seen in ``lang``.

    A row's own ``lang`` may be null. If all are null, the model cannot be trained and every text
    containing a letter is kept. Duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    min_score = MIN_LANGUAGE_SCORE if model.is_trained else 0
    is_known_language = (F.size("spans") > 0) & (F.col("score") >= min_score)
    return (
        identify_languages(docs, model)
        .filter(is_known_language)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive and anomalous texts. Duplicate rows get the same result."""
    model = fit_quality_model(add_rule_statistics(docs), read_labels(spark, sf_dir))
    return classify_quality(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity on 5-word shingles).

    Identical rows are deduplicated too. Null and blank texts are not clustered and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting each document 0, 1 or 2 times with its original id.

    A null source is its own group, a null text has zero words, and duplicates are sampled together.
    """
    sized_df = add_size_and_shuffle_key(docs.select(*DOCUMENT_COLUMNS))
    return explode_copies(apply_mix(sized_df, plan_standard_mix(sized_df))).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest for all rows, duplicates included. Null text is one EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir), name)
    return docs
