"""Extract any statistical table from the saved responses, including every labelled column."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit

from mirante.operators.reshape import collect_pivot_labels
from mirante.operators.tasks import run_concurrently
from mirante.plans.services.index import Selection, parse_selected_responses
from mirante.sinks.publish import (
    resolve_output_root,
    sink_delimited,
    write_rejection_report,
)
from mirante.sources.tables import read_table
from mirante.workspace import materialize

ELEMENT_KEY = ("response_id", "element_no")

RECURRING_REQUESTS = {
    "centre_west": Selection(levels=(3,), territories=("50", "51", "52", "53")),
    "country": Selection(levels=(1,)),
    "other_table": Selection(
        7001, levels=(3,), first_month=0, last_month=0, variables=(), index_types=()
    ),
}


def _publish_request(
    responses: DataFrame, name: str, selection: Selection, root: str
) -> DataFrame:
    selected = parse_selected_responses(responses, selection).where(
        isnotnull("problem") | selection.takes_element()
    )
    parsed = materialize(selected.select(*ELEMENT_KEY, "problem", "fields"), "request")
    write_rejection_report(parsed, ["response_id"], root, f"survey_requests/{name}")

    elements = parsed.where("problem IS NULL")
    long_df = elements.select(
        lit(name).alias("request"),
        *ELEMENT_KEY,
        explode("fields").alias("label", "value"),
    )
    labels = dict(
        enumerate(
            collect_pivot_labels(long_df.select("label").distinct(), "label", ["label"])
        )
    )
    wide_df = elements.select(
        *ELEMENT_KEY,
        *(col("fields")[label].alias(str(i)) for i, label in labels.items()),
    )
    sink_delimited(
        wide_df,
        f"{root}/survey_requests/{name}",
        dict(zip(wide_df.columns, [*ELEMENT_KEY, *labels.values()])),
    )
    return long_df


def publish_requests(
    responses: DataFrame, requests: Mapping[str, Selection], root: str
) -> DataFrame:
    """Publish one table per request with a column per label, and report its malformed responses.

    The published schema depends on the data, so the result is returned in long format: request, response_id,
    element_no, label and value.
    """
    tasks = (
        partial(_publish_request, responses, name, selection, root)
        for name, selection in requests.items()
    )
    return reduce(DataFrame.union, run_concurrently(responses.sparkSession, *tasks))


def survey_request_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the recurring extracts: the Centre-West states, the national series, and all of table 7001."""
    responses = read_table(spark, data_dir, "survey_responses")
    return publish_requests(
        responses, RECURRING_REQUESTS, resolve_output_root(spark, output_dir)
    )


def survey_request(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Publish an ad hoc extract filtered by table, levels, territories, months, variables and index types."""
    responses = read_table(spark, data_dir, "survey_responses")
    return publish_requests(
        responses, {name: selection}, resolve_output_root(spark, output_dir)
    )
