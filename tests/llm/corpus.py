"""Builders for small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be bi bo ca ce co da de di fa fi ga gu la le li ma mi na no pa pe ra ri sa so ta ti vé ño".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size digest salt content member winner row found score notes spans length piece count n_tokens a.b".split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [generate_text(rng, 1)]
    return " ".join(words)


def table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """Build a DataFrame from the rows, adding columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: list[tuple] | dict) -> DataFrame:
    return table(
        spark,
        list(rows.items()) if isinstance(rows, dict) else rows,
        doc_id=pa.int64(),
        text=pa.string(),
    )


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_sample_rows(data_dir, "documents")
    }
