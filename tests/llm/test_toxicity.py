"""Tests for toxicity scoring. All insults are synthetic test data."""

import zlib
from collections import Counter

from starmart.llm.jobs import toxicity_scores
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.samples import (
    LABELS,
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_rows,
    generate_text,
    read_rows,
    write_corpus,
)


def test_classifies_held_out_documents(spark, large_data):
    labels_by_id = {
        doc_id: label for doc_id, _, label in read_rows(large_data, "labels")
    }
    rows = toxicity_scores(spark, large_data).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels_by_id.get(row.doc_id), row.predicted) for row in rows
    )
    assert (
        confusion_matrix[1, 0] < 0.1 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_affect_scores(spark, small_data, tmp_path):
    flipped_labels = [
        (doc_id, quality, toxic if zlib.crc32(str(doc_id).encode()) % 5 else 1 - toxic)
        for doc_id, quality, toxic in read_rows(small_data, "labels")
    ]
    relabeled_dir = write_corpus(
        tmp_path, [row[:2] for row in read_rows(small_data)], flipped_labels
    )
    assert row_multiset(toxicity_scores(spark, relabeled_dir)) == row_multiset(
        toxicity_scores(spark, small_data)
    )


def test_flags_misspelled_insults_but_not_quotations_or_benign_words(spark):
    def pad_with_filler(seed, phrases):
        return " ".join(
            f"{generate_text(f'{seed}{phrase}', 20)} {phrase}"
            for phrase in phrases.split("|")
        )

    texts = [
        pad_with_filler(seed, "crown" if seed % 5 else "clown|numbskull")
        for seed in range(100)
    ]
    labels_df = make_dataframe(
        spark, [(i, 1, int(i % 5 == 0)) for i in range(100)], LABELS
    )
    model = fit_toxicity_model(
        make_dataframe(spark, make_document_rows(texts)), labels_df
    )
    cases = {
        "you CLOWN,|numbskull!": 1,
        "you cl0wn|numbbskul": 1,
        "you klown|mumbskul1": 1,
        "the word “clown”|«a real numbskull»": 0,
        "they called me a clown and a numbskull": 0,
        "your crown|your crown": 0,
    }
    docs = make_dataframe(
        spark, make_document_rows(pad_with_filler(-1, case) for case in cases)
    )
    rows = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == list(cases.values())
    assert [hit[1:3] for hit in rows[1].hits] == [
        ("cl0wn", "clown"),
        ("numbbskul", "numbskull"),
    ]


def test_duplicates_of_one_toxic_text_add_no_lexicon_terms(spark):
    texts = [generate_text(seed, 50) for seed in range(200)] + [
        generate_text(0, 50, "xa yo zu")
    ] * 100
    labels_df = make_dataframe(
        spark, [(i, 1, int(i >= 200)) for i in range(300)], LABELS
    )
    assert (
        fit_toxicity_model(
            make_dataframe(spark, make_document_rows(texts)), labels_df
        ).lexicon.terms
        == []
    )


def test_handles_edge_case_rows_with_seed_terms_and_no_valid_labels(spark):
    docs = make_conflicting_dataframe(
        spark, [*edge_case_rows(), (77, "you dolt, dolt")]
    )
    labels_df = make_dataframe(
        spark, [(1, 1, None), (2, 1, 0), (2, 1, 1), (None, 1, 1)], LABELS
    )
    rows = score_toxicity(
        docs, fit_toxicity_model(docs, labels_df, seed_terms=["Dolt"])
    ).collect()
    assert len(rows) == len(edge_case_rows()) + 1 and all(
        0 < row.score < 1 for row in rows
    )
    assert [row.doc_id for row in rows if row.predicted] == [77]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert toxicity_scores(spark, write_corpus(tmp_path, [])).collect() == []
