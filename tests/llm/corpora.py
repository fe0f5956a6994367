"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillscope.runtime.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators themselves use, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "bucket component_id content copies document end excerpt ids keep_id kept piece rank row score size start step"
    " stratum mapped_value"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame of (doc_id, text, lang, source) rows plus `CLASHING_COLUMNS`; lang and source are optional."""
    df = create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def index_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by doc_id, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_unique_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are effectively unique across calls sharing `rng`."""
    return [f"w{rng.getrandbits(48):x}" for _ in range(count)]


def tokenizer_path(name: str) -> str:
    """Return the path of a public vocabulary file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Straße  İstanbul naïve 漢字 🙂\x00\x1c é. ́x",
    "It's 12,345.6; don'T. WE'LL, ok., a.b,\n\nA. <|endoftext|> x<|startoftext|>Y. <|ENDOFTEXT|>",
    "the same line\nthe same line\n \nthe same line\r\n",
    "a" * 30_000,
    " ".join(f"long{i % 977}" for i in range(40_000)),
]
