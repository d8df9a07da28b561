"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_dir

# Texts that tend to break operators: null, blank, single-word, unusual whitespace and scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "ÉCOLE İstanbul ΟΔΟΣ straße\u00a0x\u2003y\x1cz\x0bw",
    "日本語のテキスト 😀 e\u0301 \x00 end",
    "it's  a\n\n  test ,. <|endoftext|> a  <|endoftext|>b 12.50; Привет мир!\r\n",
]


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    letters = "bdgklmnprstuvioy"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def prose(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, with extra columns to test operator name collisions."""
    return table(
        spark, rows, {"doc_id": pa.int64(), "text": pa.string()}, *extra_columns
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: dict, *extra_columns: str
) -> DataFrame:
    records = [dict(zip(schema, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(schema))
    ).coalesce(2)
    return df.withColumns({name: lit("theirs") for name in extra_columns})


def sample(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{name}.parquet").to_pylist()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
