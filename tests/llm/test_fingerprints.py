"""Tests for the sensitivity of I-Match fingerprints to text changes."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starmart.llm import frames
from starmart.llm.fingerprints import (
    fingerprint_texts,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.samples import (
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import final_plan

TEXTS = [generate_text(seed, 150) for seed in range(60)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_idf_lexicon(
        make_dataframe(spark, make_document_rows(TEXTS)), (math.log(2), math.log(21))
    )


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, lexicon):
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    lexicon_terms = {
        word for word, count in doc_frequencies.items() if 3 <= count <= 30
    }
    texts = [f"{TEXTS[0]} {word}" for word in [*doc_frequencies][::5] + ["unseen"]]
    texts.append(" ".join(reversed(TEXTS[0].upper().split())))
    fingerprints_df = fingerprint_texts(
        make_dataframe(spark, make_document_rows(texts)), lexicon
    )
    fingerprints = dict(fingerprints_df.collect())
    terms = [lexicon_terms & {*text.lower().split()} for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        assert (fingerprints[i] == fingerprints[j]) == (terms[i] == terms[j])
    assert "Python" not in final_plan(fingerprints_df)


def test_similarity_decreases_as_more_words_are_replaced(spark, lexicon):
    variants = [
        (
            i,
            " ".join(
                text.split()[n_replaced:] + generate_text(i + 100, n_replaced).split()
            ),
            str(n_replaced),
        )
        for i, text in enumerate(TEXTS)
        for n_replaced in (0, 5, 75, 150)
    ]
    fingerprints_df = fingerprint_texts(
        make_dataframe(spark, variants), lexicon, ["doc_id", "lang"]
    )
    pairs_df = fingerprints_df.join(
        fingerprints_df.filter("lang = '0'").toDF("doc_id", "_", "original"), "doc_id"
    )
    similarity = fingerprint_similarity(F.col("fingerprint"), F.col("original"))
    means = dict(pairs_df.groupBy("lang").agg(F.avg(similarity)).collect())
    assert means["0"] == 1 > means["5"] > 0.8 > 0.5 > means["75"] > 0.15 > means["150"]


def test_edge_case_rows_match_with_and_without_broadcast(
    spark, monkeypatch, no_broadcast
):
    docs = make_conflicting_dataframe(spark, edge_case_rows())
    lexicon = build_idf_lexicon(docs)
    actual = row_multiset(fingerprint_texts(docs, lexicon))
    assert Counter(doc_id for doc_id, _ in actual.elements()) == Counter(
        row[0] for row in edge_case_rows()
    )
    null_fingerprint, empty_fingerprint, blank_fingerprint = (
        dict(actual.keys())[doc_id] for doc_id in range(3)
    )
    assert null_fingerprint == empty_fingerprint != blank_fingerprint
    monkeypatch.setattr(frames, "MOST_BROADCAST_KEYS", 0)
    assert row_multiset(fingerprint_texts(docs, lexicon)) == actual


def test_lexicon_from_empty_corpus_fingerprints_every_text(spark):
    empty_df = make_dataframe(spark, [])
    assert fingerprint_texts(empty_df, build_idf_lexicon(empty_df)).collect() == []
    assert (
        fingerprint_texts(
            make_dataframe(spark, make_document_rows(TEXTS)),
            build_idf_lexicon(empty_df),
        ).count()
        == 60
    )
