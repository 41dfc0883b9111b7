"""Holds a result against DuckDB's answer over the corpus tables."""

import duckdb
from pyspark.sql import DataFrame

from mirante.sources.tables import table_path
from tests.compare import assert_same_table


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        assert_same_table(result.toArrow(), connection.sql(statement).to_arrow_table())
