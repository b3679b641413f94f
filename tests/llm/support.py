"""Test helpers and small corpora. All texts, addresses and vectors are synthetic."""

import random
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm.statements import get_statement

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 12,345.6 o'clock   \n\n  isn't it?  ",
    "naïve Straße İstanbul ΟΔΟΣ e\u0301 \u0301 夢を見る 👩‍👩‍👧 \U0001d4b3",
    "no\u00a0break\u2028line\u0085next\x1cfile\x00nul\ufeffmark",
    "<|endoftext|> <s> <0x41> <unk> ▁▁",
    "same text twice",
    "same text twice",
]


def make_documents_df(spark, texts, first_id: int = 0) -> DataFrame:
    rows = list(enumerate(texts, first_id))
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those that operators use internally."""
    default_names = [
        "id",
        "row",
        "rank",
        "count",
        "size",
        "file",
        "label",
        "digest",
        "item",
        "key",
    ]
    new_columns = [name for name in (*default_names, *names) if name not in df.columns]
    return df.withColumns({name: lit("mine") for name in new_columns})


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ta ro mi ken su al or be"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_mixed_character_texts() -> list[str]:
    """Generate short random texts mixing letters, punctuation, combining marks and whitespace."""
    rng = random.Random(5)
    parts = [
        *"aZs'.,1é夢\u0301\x01\x1c\t\r\n   \u0085\u00a0\u2003\u3000—",
        "'re",
        "the",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(20_000)]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def find_connected_components(ids, has_edge) -> dict[int, tuple[int, int]]:
    """Map each id to (degree, minimum id in its component) by checking every pair."""
    adjacency = {node_id: [] for node_id in ids}
    for node_id in ids:
        for other_id in ids:
            if node_id < other_id and has_edge(node_id, other_id):
                adjacency[node_id].append(other_id)
                adjacency[other_id].append(node_id)
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return {node_id: (len(adjacency[node_id]), roots[node_id]) for node_id in ids}


def run_reference_sql(folder: str, name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(get_statement(name)))


def write_data_folder(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
