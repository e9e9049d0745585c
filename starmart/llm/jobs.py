"""Jobs that run each operator over a full corpus directory with production settings."""

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import cross_validation_fold, read_documents, read_labels
from starmart.llm.frames import stored
from starmart.llm.language import fit_language_model, identify_languages
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    add_size_and_shuffle_key,
)
from starmart.llm.near_duplicates import find_near_duplicate_groups
from starmart.llm.packing import pack_pieces
from starmart.llm.parity_sketches import Similarity
from starmart.llm.pieces import tokenize_and_chunk
from starmart.llm.quality import (
    fit_quality_model,
    classify_from_statistics,
    add_rule_statistics,
)
from starmart.llm.sharding import assign_shards, write_shards
from starmart.llm.token_counts import UnigramVocabulary, count_tokens, read_pieces
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity
from starmart.sources.filesystem import FileSystem
from starmart.workspace import new_output_path

SOURCE_WEIGHTS = (3, 1, 2)
END_OF_DOCUMENT = 1


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    sized_docs = add_size_and_shuffle_key(read_documents(spark, sf_dir)).select(
        "doc_id", "source", "size", "ticket"
    )
    sized_docs = stored(sized_docs, "sizes")
    mixed_docs = apply_mix(sized_docs, plan_standard_mix(sized_docs))
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the labels are ``held_out`` for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = cross_validation_fold(5).eqNullSafe(0)
    model = fit_toxicity_model(docs, read_labels(spark, sf_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("hits").alias("n_hits"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license names and notices in each document."""
    return scan_licenses(read_documents(spark, sf_dir))


def token_counts(
    spark: SparkSession, sf_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model over a SentencePiece vocabulary."""
    vocabulary = UnigramVocabulary.of(
        read_pieces(model_file or _get_tokenizer_path("piece_bpe_32k.model"))
    )
    counts = count_tokens(read_documents(spark, sf_dir), vocabulary)
    return counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.9 on 3-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, sf_dir), Similarity(3, Fraction(9, 10))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    statistics = stored(add_rule_statistics(docs).drop("text"), "statistics")
    model = fit_quality_model(statistics, read_labels(spark, sf_dir))
    rule_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return classify_from_statistics(statistics, model).select(
        "doc_id", *rule_columns, "kept", "anomaly"
    )


def shard_documents(
    spark: SparkSession,
    sf_dir: str,
    num_shards: int = 128,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as shards, read it back, and return each document's location and checksum.

    Without ``output_dir``, shards go to shared scratch space and are deleted on application exit.
    """
    shard_dir = output_dir or new_output_path(spark, "shards")
    sharded_docs = write_shards(
        assign_shards(read_documents(spark, sf_dir), range(num_shards)), shard_dir
    )
    if not output_dir:
        FileSystem(spark, shard_dir).remove_on_exit(shard_dir)
    return sharded_docs.selectExpr(
        "doc_id", "shard", "slot", "crc32(binary(text)) AS text_crc32"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third are ``held_out`` from training for evaluation."""
    docs = read_documents(spark, sf_dir)
    held_out = cross_validation_fold(3).eqNullSafe(1)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed 4,096-token training sequences."""
    return build_packing_manifest(read_documents(spark, sf_dir), tokenizer_file)


def plan_standard_mix(sized_docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5 times the corpus size, sampling each document at most twice."""
    return plan_mix(
        sized_docs,
        assign_cyclic_weights(sized_docs, SOURCE_WEIGHTS),
        budget_share=1.5,
        most_passes=2,
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize, chunk and pack ``docs``, replacing each chunk's token ids with their CRC-32."""
    tokenizer_file = tokenizer_file or _get_tokenizer_path("word_bpe_49k.json")
    chunks = tokenize_and_chunk(docs, tokenizer_file, END_OF_DOCUMENT)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _get_tokenizer_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to a folder with {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
