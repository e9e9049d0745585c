"""Small test corpora. All texts and their defects are synthetic."""

import os
import random
import re
import string
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12 34 !?",
    "one",
    "Two  words\n",
    "a b c\x1cd\x85e \x00 f",
    "İ ẞ ΣΑΣ J̌ é ́ 😀 中文，中文 <|endoftext|> it's",
    "x" * 20_000,
    "line\nline\n \nline\r\nline " * 3,
]

# Column names that operators use internally.
CONFLICTING_COLUMNS = """size score count key term word label queue ticket slot shard row_key digest weight
    n_words kept spans hits piece length offset features pass copies target text_hash _""".split()


def generate_text(seed, num_words, syllables="ka ri to men sul ba ne od li par"):
    """Generate random pseudo-words with skewed frequencies, about fifteen per line."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.choice([1, 2, 3, 3])))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words).rstrip()


def make_document_rows(texts, lang="xx", source="web"):
    return [
        (doc_id, text, lang, source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def edge_case_rows():
    """Return rows with unusual and very long texts, nulls in every column, and duplicate rows and IDs."""
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            generate_text(1, 60_000),
            *(generate_text(seed, 80) for seed in range(6)),
        ]
    )
    rows_with_nulls = [
        (None, generate_text(7, 70), "xx", None, None),
        (4, generate_text(8, 70), None, "news", 1),
    ]
    return [*rows, rows[-1], rows[-1], rows[0], *rows_with_nulls, (None,) * 5]


def make_dataframe(spark, rows, schema=DOCUMENTS):
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(
        2, schema.names[0]
    )


def make_conflicting_dataframe(spark, rows):
    """Build a documents DataFrame with extra columns that collide with operators' internal ones."""
    return make_dataframe(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clutter"))
    )


def write_corpus(directory, rows, labels=()):
    pq.write_table(_to_arrow_table(rows, DOCUMENTS), directory / "documents.parquet")
    pq.write_table(_to_arrow_table(labels, LABELS), directory / "labels.parquet")
    return str(directory)


def read_rows(directory, name="documents"):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{directory}/{name}.parquet").to_pylist()
    ]


def row_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
