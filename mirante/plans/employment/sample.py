"""A sample of the ledger that is small enough for a dashboard."""

from pyspark.sql import DataFrame, SparkSession

from mirante.operators.statistics import stratified_sample
from mirante.plans.employment.ledger import ROW_ID, read_ledger


def stratified_movement_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50
) -> DataFrame:
    """Return a deterministic sample (2% by default) stratified by state and feed, with weights summing to the total."""
    rows = read_ledger(spark, data_dir).select(*ROW_ID, "uf", "tipo", "competenciamov")
    return stratified_sample(rows, ["uf", "tipo"], ROW_ID, one_in)
