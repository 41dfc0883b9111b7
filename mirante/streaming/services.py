"""Streaming job that maintains the latest observation of each services series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mirante.functions.numbers import MONEY_TYPE
from mirante.operators.ordered import keep_last
from mirante.operators.tasks import run_concurrently
from mirante.plans.services.index import (
    FETCH_ORDER,
    SERIES_KEY,
    Selection,
    extract_observations,
    parse_selected_responses,
)
from mirante.sinks.stored import AppendTable, MergedTable
from mirante.streaming.runner import TriggerConfig
from mirante.workspace import persisted

LATEST_OBSERVATION_SCHEMA = (
    f"territorio_codigo string, variavel_codigo int, tipo_codigo int, mes int, valor {MONEY_TYPE}, response_id bigint, "
    "observations bigint, fetched_at timestamp_ntz, element_no int"
)
REJECTED_RESPONSE_SCHEMA = (
    "response_id bigint, fetched_at timestamp_ntz, problem string"
)


def _get_latest_observations(rows: DataFrame) -> DataFrame:
    return keep_last(
        rows, SERIES_KEY, ["mes", *FETCH_ORDER], observations=F.sum("observations")
    )


def stream_services_latest(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    selection: Selection = Selection(),
) -> DataFrame:
    """Maintain the latest value for each series' most recent month, and quarantine unparseable responses.

    Each batch is parsed once for both outputs, which would not be possible with two separate streams.
    """
    folder = f"{output_dir}/stream_services_latest"
    latest_table = MergedTable(
        spark, f"{folder}/newest", LATEST_OBSERVATION_SCHEMA, SERIES_KEY
    )
    rejected_table = AppendTable(
        spark, f"{folder}/unreadable", REJECTED_RESPONSE_SCHEMA
    )

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        with persisted(parse_selected_responses(responses, selection)) as elements:
            observations = (
                extract_observations(elements, selection)
                .dropna(subset="valor")
                .withColumn("observations", lit(1))
            )
            run_concurrently(
                spark,
                lambda: rejected_table.append(
                    batch_id, elements.dropna(subset="problem")
                ),
                lambda: latest_table.merge(
                    batch_id,
                    _get_latest_observations(observations.drop("territorio")),
                    _get_latest_observations,
                ),
            )

    pace.run(
        pace.read(spark, inbox, "survey_responses").writeStream.foreachBatch(
            process_batch
        ),
        folder,
    )
    return latest_table.read().drop("fetched_at", "element_no")
