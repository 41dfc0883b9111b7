"""Five-stage pipeline from raw documents to packed training sequences. Part of ``mirante.llm``.

Each stage takes the Spark session, the output of the previous stage, and the input table directory. Every stage but
the last filters the documents and preserves all their columns, regardless of name. All stages treat null text as an
empty string and return an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from mirante.cli import main
from mirante.llm.decontamination import drop_contaminated
from mirante.llm.exact_dedup import drop_exact_duplicates
from mirante.llm.jaccard import drop_near_duplicates
from mirante.llm.jobs import (
    MIN_QUALITY_SCORE,
    packing_plan,
    quality_model,
    training_sequences,
)
from mirante.llm.quality import drop_low_quality
from mirante.llm.tables import read_corpus, stored
from mirante.workspace import release_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on the labelled documents in ``sf_dir``. Keep all if there are no labels."""
    return drop_low_quality(docs, quality_model(spark, sf_dir), MIN_QUALITY_SCORE)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Documents with no words or a null id are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark text."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    docs = read_corpus(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in stages:
        docs = stored(stage(spark, docs, sf_dir), name)
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each output as Parquet for the next stage to read."""
    return _run_stages(spark, sf_dir, STAGES)


def sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the filtering stages and return packed training sequences with their token ids."""
    return training_sequences(_run_stages(spark, sf_dir, STAGES[:-1]))


if __name__ == "__main__":
    main(jobs={"run": run, "sequences": sequences})
