"""Tests for license scanning against a brute-force reference implementation."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from starmart.llm.jobs import license_scan
from starmart.llm.license_templates import PHRASES, TEMPLATES, Template
from starmart.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.samples import (
    ascii_lower,
    make_conflicting_dataframe,
    row_multiset,
    make_dataframe,
    make_document_rows,
    edge_case_rows,
    generate_text,
    write_corpus,
)


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_license_matches(text):
    words = tokenize_words(text)
    matches = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_phrase_matching_handles_edge_case_rows(spark):
    texts = [
        "MIT\n-License; apache_license, mit license",
        "general public",
        "license",
        "mit",
    ]
    rows = edge_case_rows() + make_document_rows(
        [*texts, "mit licenseé", "General Public License " * 3000]
    )
    result_df = scan_licenses(make_conflicting_dataframe(spark, rows).coalesce(1)).drop(
        "labels", "score"
    )
    assert row_multiset(result_df) == Counter(
        (row[0], *expected_license_matches(row[1])) for row in rows
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)

    def random_text(n_words):
        return " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=n_words))

    templates = [
        Template("any", "any", random_text(n_words)) for n_words in (2, 4, 5, 8, 9, 20)
    ]
    rows = make_document_rows(random_text(rng.randrange(90)) for _ in range(60))
    expected = Counter()
    for template_id, template in enumerate(templates):
        template_bigrams = set(pairwise(template.text.split()))
        stride = 1 << (len(template.text.split()) - 1).bit_length()
        for doc_id, content, *_ in rows:
            for start in range(0, len(words := content.split()), stride):
                overlap = len(
                    template_bigrams
                    & set(pairwise(words[start : start + 2 * stride + 1]))
                )
                if overlap >= threshold * len(template_bigrams):
                    expected[
                        doc_id, start, template_id, overlap / len(template_bigrams)
                    ] += 1
    matches_df = find_matching_blocks(make_dataframe(spark, rows), templates, threshold)
    assert (
        expected
        and row_multiset(matches_df, "doc_id", "start", "template", "containment")
        == expected
    )


def test_each_notice_adds_only_its_own_label(spark):
    cases = {
        template.text.upper().replace(" ", "\n"): template.label
        for template in TEMPLATES
    }
    cases[TEMPLATES[2].text.replace("person", "one")] = "mit"
    cases[
        f"licensed under CC BY 4.0 {generate_text(2, 99)} licensed under CC BY-SA 4.0"
    ] = "cc-by,cc-by-sa"
    cases["the rights of all are reserved"] = ""
    rows = make_document_rows(
        f"{generate_text(i, i)} {notice} {generate_text(1, 9)}"
        for i, notice in enumerate(cases)
    )
    results = scan_licenses(make_dataframe(spark, rows)).orderBy("doc_id").collect()
    for row, (notice, labels) in zip(results, cases.items(), strict=True):
        phrase_labels = expected_license_matches(notice)[-1]
        assert row.labels == ",".join(
            sorted({*labels.split(","), phrase_labels} - {""})
        )
    # Replacing one word changes two of the MIT notice's 26 bigrams.
    assert [row.score for row in results[-3:]] == [24 / 26, 1, 0]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert license_scan(spark, write_corpus(tmp_path, [])).collect() == []
