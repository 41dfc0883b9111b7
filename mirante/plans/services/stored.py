"""Store the latest value of each observation. Responses overlap, and a later fetch may revise or retract a value."""

from pyspark.sql import DataFrame, SparkSession

from mirante.functions.numbers import MONEY_TYPE
from mirante.operators.ordered import keep_last
from mirante.plans.services.index import (
    FETCH_ORDER,
    OBSERVATION_KEY,
    Selection,
    extract_observations,
    parse_selected_responses,
)
from mirante.sinks.stored import MergedTable
from mirante.sources.tables import read_table


def latest_figures(rows: DataFrame) -> DataFrame:
    """Deduplicate on the observation key, keeping the most recently fetched row."""
    return keep_last(rows, OBSERVATION_KEY, FETCH_ORDER)


class ServicesIndexTable:
    """Persisted table of ``latest_figures``. Upserts are idempotent, and batches may arrive out of order."""

    SCHEMA = (
        f"territorio_codigo string, variavel_codigo int, tipo_codigo int, mes int, territorio string, valor {MONEY_TYPE}, "
        "response_id bigint, fetched_at timestamp_ntz, element_no int"
    )

    def __init__(
        self, spark: SparkSession, path: str, selection: Selection = Selection()
    ):
        self._table = MergedTable(spark, path, self.SCHEMA, OBSERVATION_KEY)
        self._selection = selection

    def upsert(self, batch: int, responses: DataFrame) -> None:
        rows = extract_observations(
            parse_selected_responses(responses, self._selection), self._selection
        )
        self._table.merge(batch, latest_figures(rows), latest_figures)

    def read(self) -> DataFrame:
        return self._table.read().drop("element_no")


def services_index_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    batch: int,
    selection: Selection = Selection(),
) -> DataFrame:
    """Upsert a batch of saved responses into the series table, keeping the latest fetch of each observation."""
    series_table = ServicesIndexTable(spark, f"{output_dir}/services_series", selection)
    series_table.upsert(batch, read_table(spark, data_dir, "survey_responses"))
    return series_table.read()
