"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.corpus import read_documents
from starmart.workspace import materialize
from tests.llm.samples import (
    DOCUMENTS,
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    edge_case_rows,
    generate_text,
    words_of,
    write_corpus,
)


def test_each_stage_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 200), "xx", f"source {i % 3}") for i in range(60)
    ]
    bad_docs_by_stage = {
        "language_id": {
            100: None,
            101: "1 2 3 " * 50,
            102: generate_text(0, 200, "да ны жё ки"),
        },
        "quality_rules": {
            200: generate_text(200, 49),
            201: generate_text(201, 200).replace(" ", "$$$ "),
        },
        "near_duplicates": {
            300: clean_rows[0][1],
            301: f"{clean_rows[1][1]} and a few more words",
        },
    }
    bad_docs_by_stage["quality_rules"][202] = generate_text(202, 200).replace(
        " ", "### "
    )
    bad_rows = [
        (*case, None, "source 0")
        for cases in bad_docs_by_stage.values()
        for case in cases.items()
    ]
    corpus_dir = write_corpus(
        tmp_path, clean_rows + bad_rows, [(201, 0), *((i, 1) for i in range(30))]
    )
    docs, id_counts = read_documents(spark, corpus_dir), [
        Counter(row[0] for row in clean_rows + bad_rows)
    ]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
        if name in bad_docs_by_stage:
            assert id_counts[-1] == id_counts[-2] - Counter(
                bad_docs_by_stage[name].keys()
            )
    mixed_ids, packed_ids = id_counts[-2:]
    assert Counter(doc_id % 3 for doc_id in mixed_ids.elements()) == {
        0: 40,
        1: 17,
        2: 33,
    }
    assert packed_ids == mixed_ids and max(mixed_ids.values()) == 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = edge_case_rows()
    result_df = stage(
        spark, make_conflicting_dataframe(spark, rows), write_corpus(tmp_path, [])
    )
    if name == "sequence_packing":
        assert row_multiset(result_df.filter("piece = 0"), "doc_id") == Counter(
            row[:1] for row in rows
        )
        return
    actual = row_multiset(result_df)
    assert (
        result_df.columns == DOCUMENTS.names and actual and actual.keys() <= set(rows)
    )
    if name == "quality_rules":
        assert actual == Counter(row for row in rows if len(words_of(row[1])) >= 50)


def test_language_filter_without_labels_keeps_texts_with_letters(spark):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_dataframe(spark, [(1, "text"), (2, "42")]), ""
    )
    assert row_multiset(filtered_df, "doc_id") == {(1,): 1}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
