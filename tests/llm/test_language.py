"""Tests for language identification, using synthetic languages."""

import pytest

from starmart.llm.jobs import document_languages
from starmart.llm.language import fit_language_model, identify_languages
from tests.llm.samples import (
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_rows,
    generate_text,
    read_rows,
)

SYLLABLES = {"aa": "ka ri to men sul", "bb": "zu qué wy oux gh", "cc": "да ны жё ки ро"}


def generate_language_text(language, n_words, seed=99):
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, 200, seed), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        make_conflicting_dataframe(spark, [*rows, (9, None, "aa"), (9, "zu zu", None)])
    )


def test_predicts_language_of_held_out_documents(spark, sample_data):
    expected_langs = {doc_id: lang for doc_id, _, lang, *_ in read_rows(sample_data)}
    rows = document_languages(spark, sample_data).collect()
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(expected_langs) and len(is_correct) > len(rows) / 4
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_spans_split_on_language_switches_but_not_loanwords(spark, model):
    segments = [
        generate_language_text("aa", 60) + " ",
        generate_language_text("bb", 20) + " ",
        generate_language_text("cc", 1) + " ",
        generate_language_text("aa", 9),
    ]
    loanword_text = (
        f"{generate_language_text('aa', 30)} zuqué {generate_language_text('aa', 30)}"
    )
    docs = make_dataframe(
        spark,
        make_document_rows(["".join(segments), loanword_text, "日本語のテキスト"]),
    )
    multilingual, monolingual, unknown = (
        identify_languages(docs, model).orderBy("doc_id").collect()
    )
    spans = [
        (multilingual.text[span.start : span.end], span.lang)
        for span in multilingual.spans
    ]
    assert spans == list(zip(segments, ["aa", "bb", "cc", "aa"]))
    assert multilingual.lang_pred == "aa" and 0.6 < multilingual.score < 0.9
    assert (len(monolingual.spans), monolingual.score) == (1, 1.0)
    assert unknown.lang_pred in SYLLABLES and unknown.score == 0


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        make_conflicting_dataframe(spark, edge_case_rows()), model
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
        ) == has_letter and 0 <= row.score <= has_letter
        covered_text = "".join(row.text[span.start : span.end] for span in row.spans)
        assert covered_text == (row.text if has_letter else "")


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = fit_language_model(make_dataframe(spark, []))
    predictions_df = identify_languages(
        make_dataframe(spark, make_document_rows(["some text"])), untrained_model
    )
    assert row_multiset(predictions_df, "lang_pred", "score") == {("und", 0.0): 1}
    assert identify_languages(make_dataframe(spark, []), model).collect() == []
