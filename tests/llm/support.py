"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "nu", "re", "sa", "ti", "vo", "é", "ß", "zu", "pe")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words\n\n",
    "ÀÉÎ İstanbul K ΣΑΣ J̌ é ﬁ ① ｆｕｌｌ width end",
    "😀😀 👩‍👩‍👧 漢字 \U0001f9ff ▁ already▁escaped ▁",
    "nul\x00inside \x1c\x1f\x85 controls",
    "It's <|endoftext|> and <|ENDOFTEXT|>, isn't it... <s> </s> <unk> 3.14, a.b,c.'s",
    "a" * 3000,
)

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Generate ``count`` words of text with random punctuation and line breaks."""
    rng = random.Random(-seed)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        for word in words(seed, count)
    ).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    return spark.createDataFrame(
        pa.table(columns | {"text": pa.array(texts, pa.string())})
    ).coalesce(3)


def with_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in names))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
