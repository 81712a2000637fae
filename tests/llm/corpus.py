"""Helpers for building small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ri sto ven ul bra mik do ft eg".split(),
    "south": "lé ou pha xi nço aé qui zè ty oc".split(),
    "east": "да ко ли жу ны ве шт ор ми я".split(),
}
_WORDS = {
    lang: [
        "".join(parts)
        for length in (1, 2, 3, 4)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES.items()
}
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(5, 5 + len(_WORDS["north"])))
)
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "?!",
    "7",
    "\x00",
    "İstanbul ΣΑΣ é",
    "\U0001f600 損",
    "x" * 5000,
]


def random_words(rng: random.Random, n_words: int, lang: str = "north") -> list[str]:
    return rng.choices(_WORDS[lang], cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)


def random_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    return " ".join(random_words(rng, n_words, lang))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text after `n_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[pos : pos + (edit_type > 0)] = [f"new{rng.randrange(10**9)}"] * (
            edit_type < 2
        )
    return " ".join(words)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from tuples of `doc_id`, `text` and optionally `lang` and `source`."""
    defaults = (None, None, "north", "web")
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row + defaults[len(row) :])) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = "key row result score lang_pred license dice rate copies n_tokens posteriors node start kept n_words a.b"
    return docs.select("*", *(F.lit("theirs").alias(name) for name in names.split()))


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def edit_distance(left: list, right: list) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
