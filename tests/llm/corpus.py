"""Helpers for building small test corpora. All texts, names and numbers are synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa

from tests.support import collect_dicts

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  Leading   and trailing \n\n",
    "no break em\x1cseparator\x85next line",
    "﻿mark 😀 İSTANBUL ΟΔΟΣ Straße é 日本語 \x00 �",
    "▁marker ▁▁ a▁b <s> </s> <unk> <0x41> back\\slash",
]
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows):
    """Build a DataFrame of up to three partitions from (`doc_id`, `text`) or (`doc_id`, `text`, `source`) tuples."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": (rest or [None])[0],
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).coalesce(3)


def collect_annotations(df, column):
    """Collect each row as a (`doc_id`, `text`, value of `column`) tuple."""
    return [(row["doc_id"], row["text"], row[column]) for row in collect_dicts(df)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return text.translate(_TO_LOWER)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed, num_words):
    """Generate `num_words` random words, with "the" as every fourth. Different seeds share no long passages."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(num_words)
    )
    return " ".join(
        "the" if i % 4 == 3 else word for i, word in enumerate(random_words)
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
