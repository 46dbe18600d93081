"""Test documents and helpers. All texts are synthetic, and the malformed ones are intentional."""

from __future__ import annotations

import random
import re
import struct
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeioué"]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block block_score cell component_id contaminated count digest features first fraction group
    halves host ids kept key label labels length matches offset path piece prediction probability
    range rank removed_spans removed_words role row rows rule Score shard slot start total TOXIC
    toxicity value verdict words
""".split()


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), num_words))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return [token_id for (token_id,) in struct.iter_unpack("<I", packed_ids)]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    texts = list(texts)
    ids = pa.array(range(len(texts)), pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMN_NAMES, "a.b"], F.lit("the caller's"))
    )


# One text per ID. ``make_edge_case_documents_df`` adds rows with duplicate or null IDs.
EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 80),
    1: None,
    2: "",
    3: " \t\r\n ",
    4: "One",
    5: "oNE\n",
    6: generate_text(2, 70),
    7: generate_text(2, 70),
    8: generate_text(3, 120_000),
    9: "x" * 5_000,
    10: "😀 İß\u00a0ǅ \0 J\u030c \u2028 漢字",
    2**63 - 1: generate_text(4, 80),
}


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (6, EDGE_CASE_TEXTS[6]),
        (4, "Other"),
        (None, "no id"),
        (None, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {
            "lang": F.lit(None).cast("string"),
            "source": F.when(F.col("doc_id") > 5, "web"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    return with_conflicting_columns(docs_df)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                str(Path(data_dir) / f"{name}.parquet")
            ).create_view(name)
        return connection.sql(query).to_arrow_table()
