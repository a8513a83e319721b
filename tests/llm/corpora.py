"""Small test corpora. All texts in these tests are synthetic, including the malformed and abusive ones."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

Document = tuple[int | None, str | None]

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key document node group line site words lines number start starts length ids position payload removed "
    "n_words n_lines n_tokens kept grade host path rule verdict keys odd.name"
).split()


def random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


EDGE_CASE_DOCUMENTS: list[Document] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "one"),
    (
        -5,
        "Déjà VU\N{NO-BREAK SPACE}İ ß 漢字 \N{GRINNING FACE} nul\0byte <|endoftext|>\r\nit's  42!",
    ),
    (-6, "x" * 3_000),
    (-7, random_text(-7, 30_000)),
    *[(-8, random_text(1008, 60))] * 2,
    (-9, random_text(1009, 40)),
    (-9, random_text(1010, 45)),
    (None, random_text(1011, 50)),
    (None, random_text(1012, 55)),
    (None, None),
]


def make_crc32_collision(suffix: str) -> list[Document]:
    """Return two documents with null IDs whose texts have the same CRC-32."""
    return [(None, f"plumless{suffix}"), (None, f"buckeroo{suffix}")]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from ``(doc_id, text[, lang, source])`` rows, with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, SCHEMA, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(cell) if isinstance(cell, list) else cell for cell in row)
        for row in rows
    )
