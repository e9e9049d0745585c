"""Tests for token counts against an independent unigram tokenizer."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from starmart.llm.jobs import token_counts
from starmart.llm.token_counts import (
    MAX_PRETOKEN_LENGTH,
    UnigramVocabulary,
    count_tokens,
    read_pieces,
)
from tests.llm.samples import (
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_rows,
    read_rows,
    tokenizer_file,
)

MODEL = "piece_bpe_32k.model"


def test_counts_match_reference_unigram_tokenizer(spark, small_data):
    pieces = read_pieces(tokenizer_file(MODEL))
    fallback_pieces = [
        (name, -1.0) for name in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    unigram = Unigram([*fallback_pieces, *pieces.items()], unk_id=0, byte_fallback=True)

    def expected_token_count(text):
        return len(unigram.tokenize(f" {text}".replace(" ", "▁"))) if text else 0

    rows = [
        row
        for row in edge_case_rows() + read_rows(small_data)
        if "x" * 99 not in (row[1] or "")
    ]
    counts_df = count_tokens(
        make_conflicting_dataframe(spark, rows), UnigramVocabulary.of(pieces)
    )
    assert row_multiset(counts_df, "doc_id", "n_tokens") == Counter(
        (row[0], expected_token_count(row[1])) for row in rows
    )


def test_handles_ties_unknown_characters_and_overlong_words(spark):
    vocabulary = UnigramVocabulary.of(
        {"▁": -1.0, "a": -1.0, "aa": -2.0, "b": -1.0, "ab": -3.0}
    )
    texts = ["aaa", "ab", "é", "a  b", "a" * (3 * MAX_PRETOKEN_LENGTH - 1)]
    counts_df = count_tokens(
        make_dataframe(spark, make_document_rows(texts)), vocabulary
    ).orderBy("doc_id")
    assert counts_df.select("n_pretokens", "n_tokens", "log_probability").collect() == [
        (1, 3, -4),
        (1, 3, -3),
        (1, 3, -14),
        (2, 5, -5),
        (3, 3 * MAX_PRETOKEN_LENGTH // 2 + 1, -3 * MAX_PRETOKEN_LENGTH),
    ]
    assert count_tokens(make_dataframe(spark, []), vocabulary).collect() == []


def test_total_count_is_close_to_sentencepiece(spark, small_data):
    model = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    expected = sum(len(model.encode(row[1])) for row in read_rows(small_data))
    (total,) = token_counts(spark, small_data).groupBy().sum("n_tokens").first()
    assert total == pytest.approx(expected, rel=0.05)
