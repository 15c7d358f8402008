"""Small test corpora. All text is synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from poolscope.llm.text import WORD_PATTERN

SYLLABLES = "ka ri mo ten sul ba dre po wi nu zé ño üb 語 Th".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    None,
    " \t\r\n ",
    "one",
    "One",
    "two words",
    "\0" * 120,
    "\0" * 70,
    "é" * 90,
    "😀 tail   \u0085 end  \n\n",
    "it's they'll  'd 12,345.6 <|endoftext|> x",
    "la " * 400,
    "la " * 300,
    "x" * 5000,
]


class TextGenerator(random.Random):
    def words(self, count: int) -> list[str]:
        return [
            "".join(self.choices(SYLLABLES, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def altered(self, text: str, n_edits: int) -> str:
        """Return ``text`` with random word substitutions, deletions or insertions."""
        words = text.split(" ")
        for _ in range(n_edits):
            pos = self.randrange(len(words) + 1)
            words[pos : pos + self.randint(0, 1)] = self.words(self.randint(0, 1))
        return " ".join(words)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], ids=None, **extra_columns: list
) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def tokenize_words(text: str | None) -> list[str]:
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def make_shingles(text: str | None, width: int) -> list[tuple]:
    words = tokenize_words(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return [tuple(words[start : start + width]) for start in starts]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}
