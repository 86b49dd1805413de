"""Helpers for building small test corpora and computing expected results. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from smelthouse.expected import load_expected_sql
from smelthouse.llm.words import COMMON_WORDS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "Two  WORDS",
    "a\x00b \x00",
    "no-break space and em space\x0bwith\x0cfeeds",
    "ÉCOLE école école ΟΔΟΣ ß İ",
    "漢字だけの文 🙂👍🏽 \U0010ffff",
    "x" * 5000,
]


def prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences of synthetic words, with roughly the function-word frequency of real prose."""
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        synthetic_word = "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        word = rng.choice(COMMON_WORDS[:20]) if rng.random() < 0.35 else synthetic_word
        punctuation = rng.choice([""] * 10 + [",", "."])
        parts.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(parts)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with multiple partitions. IDs default to a sequence starting at 0."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict mapping `doc_id` to a column value, or to a tuple of values for multiple columns."""
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in df.select("doc_id", *columns).collect()
    }


def component_roots(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def similar_pairs(sets: Sequence[set], percent: int) -> list[tuple[int, int]]:
    """Return all index pairs of overlapping sets with Jaccard similarity >= `percent` / 100, by brute force."""
    pairs = ((a, b, len(sets[a] & sets[b])) for a in range(len(sets)) for b in range(a))
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_named_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the library's reference SQL query with the given name in DuckDB."""
    return run_sql(data_dir, load_expected_sql(query_name))
