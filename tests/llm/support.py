"""Synthetic text generators and brute-force reference implementations for the operator tests."""

import random
import re
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo né nü".split()


def generate_words(seed: object, count: int) -> list[str]:
    """Generate `count` synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))

    def random_word() -> str:
        if rng.random() < 0.15:
            return rng.choice(["the", "of", "and"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    return [random_word() for _ in range(count)]


def generate_text(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_table("documents", rows).select(["doc_id", "text"]))


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to `output_dir`. Omitted tables are empty; omitted values, null."""
    for name in TABLES:
        pq.write_table(
            _table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def sorted_rows(rows: DataFrame | list) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(ascii_lower(text or ""))
    return set(windows(words, min(size, len(words)))) if words else set()


def find_similar_pairs(sets: dict, threshold_percent: int) -> list[tuple]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
    ]


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def _table(name: str, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(TABLES[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLES[name]))
