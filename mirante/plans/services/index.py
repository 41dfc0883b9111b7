"""Combine state and national survey responses into one monthly table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from mirante.functions.months import is_month_text
from mirante.functions.numbers import parse_money
from mirante.functions.text import replace_in_order
from mirante.operators.reshape import collect_pivot_labels
from mirante.operators.sizing import spread
from mirante.operators.tasks import observe_row_count, run_concurrently
from mirante.sinks.publish import (
    resolve_output_root,
    sink_delimited,
    write_rejection_report,
)
from mirante.sources.json_arrays import read_array_splits
from mirante.sources.responses import split_saved_responses, parse_responses
from mirante.sources.tables import read_table
from mirante.sources.tree import FileTree
from mirante.sources.workbooks import (
    filter_valid_workbooks,
    materialize_workbook_errors,
)
from mirante.workspace import materialize


@dataclass(frozen=True)
class Selection:
    """Filter criteria for a statistical table. The defaults match the dashboard.

    An empty ``variables``, ``index_types`` or ``territories`` disables that filter, as does a month bound of 0.
    """

    table: int = 8694
    levels: tuple[int, ...] = (1, 3)
    first_month: int = 201501
    last_month: int = 202406
    variables: tuple[int, ...] = (11623, 11624, 11625, 11626)
    index_types: tuple[int, ...] = (56727, 56728)
    territories: tuple[str, ...] = ()

    def takes_response(self) -> Column:
        return (col("table_code") == self.table) & col("territorial_level").isin(
            *self.levels
        )

    def takes_element(self) -> Column:
        """Return a predicate for the elements from ``parse_selected_responses`` that match this selection."""
        month = when(is_month_text("mes"), col("mes").try_cast("int"))
        predicate = lit(True)
        for filter_value, condition in (
            (self.first_month, month >= self.first_month),
            (self.last_month, month <= self.last_month),
            (
                self.variables,
                col("variavel_codigo").try_cast("int").isin(*self.variables),
            ),
            (
                self.index_types,
                col("tipo_codigo").try_cast("int").isin(*self.index_types),
            ),
            (
                self.territories,
                coalesce("state_code", "country_code").isin(*self.territories),
            ),
        ):
            predicate = predicate & condition if filter_value else predicate
        return predicate


AREA = "survey"
SERIES_KEY = ("territorio_codigo", "variavel_codigo", "tipo_codigo")
OBSERVATION_KEY = (*SERIES_KEY, "mes")
FETCH_ORDER = ("fetched_at", "response_id", "element_no")

# Maps each column name to its field label in the response.
LABELS = {
    "mes": "Mês (Código)",
    "variavel_codigo": "Variável (Código)",
    "variavel": "Variável",
    "tipo_codigo": "Tipos de índice (Código)",
    "tipo_indice": "Tipos de índice",
    "valor": "Valor",
}
TERRITORY_LABELS = {
    "state_code": "Unidade da Federação (Código)",
    "state": "Unidade da Federação",
    "country_code": "Brasil (Código)",
    "country": "Brasil",
}

# Pass-through fields used only in the published table.
DESCRIPTIVE_LABELS = {
    "month_name": "Mês",
    "level_code": "Nível Territorial (Código)",
    "level": "Nível Territorial",
    "unit_code": "Unidade de Medida (Código)",
    "unit": "Unidade de Medida",
}
PUBLISHED_HEADINGS = {
    "territorio_codigo": "Brasil e Unidade da Federação (Código)",
    "territorio": "Brasil e Unidade da Federação",
    **LABELS,
    **DESCRIPTIVE_LABELS,
}

# Replacements that shorten a variable's name for the dashboard's legend.
VARIABLE_RULES = (
    ("mês/mês", "mês a mês"),
    ("mês/mesmo", "mês a mesmo"),
    (" (M/M-12)", ""),
    (" (M/M-1)", ""),
    ("PMS - ", ""),
)


def _is_chunked(responses: DataFrame) -> bool:
    return "elements_before" in responses.columns


def select_response_chunks(
    response_files: FileTree, selection: Selection, root: str, report: str
) -> DataFrame:
    """Read the selected responses in chunks that tasks fetch by range, and report files that are not responses."""
    chunks = split_saved_responses(response_files)
    write_rejection_report(chunks, ["file_path"], root, report)
    return read_array_splits(
        response_files, chunks.where(isnull("problem") & selection.takes_response())
    )


def parse_selected_responses(
    responses: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Parse each response for the selected table and levels into elements, or a ``problem`` if it is malformed."""
    selected = responses.where(selection.takes_response())
    columns = ["response_id", "fetched_at", "body"]
    if _is_chunked(responses):
        bodies = selected.select(*columns, "elements_before")
    else:
        bodies = spread(selected.select(*columns), "response_id")
    return parse_responses(bodies, LABELS | TERRITORY_LABELS | DESCRIPTIVE_LABELS)


def observations(
    elements: DataFrame, selection: Selection = Selection(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the selected elements with coalesced territory columns, integer codes and normalised variable names."""
    typed = elements.where(
        is_month_text("mes") & selection.takes_element()
    ).withColumns(
        {
            "territorio_codigo": coalesce("state_code", "country_code"),
            "territorio": coalesce("state", "country"),
            "variavel": replace_in_order("variavel", VARIABLE_RULES),
            **{
                column: expr(f"try_cast({column} AS int)")
                for column in ("mes", "variavel_codigo", "tipo_codigo")
            },
        }
    )
    return typed.select(*FETCH_ORDER, *PUBLISHED_HEADINGS, *keep)


def extract_observations(
    elements: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """Return the observations that have a territory code, with ``valor`` parsed as a number (null if suppressed)."""
    with_territory = observations(elements, selection).dropna(
        subset="territorio_codigo"
    )
    return with_territory.select(
        *OBSERVATION_KEY,
        "territorio",
        parse_money("valor").alias("valor"),
        *FETCH_ORDER,
    )


def read_observations(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    return extract_observations(
        parse_selected_responses(
            read_table(spark, data_dir, "survey_responses"), selection
        ),
        selection,
    )


def publish_index(responses: DataFrame, selection: Selection, root: str) -> DataFrame:
    """Write the index table and a rejection report of malformed responses, parsing each response once.

    The standard columns come first, in a fixed order, followed by any extra labels in sorted order.
    Accepts whole responses or chunks from ``select_response_chunks``; one malformed chunk rejects its entire response.
    """
    selected = parse_selected_responses(responses, selection).where(
        isnotnull("problem") | selection.takes_element()
    )
    observed, get_extra_field_row_count = observe_row_count(
        selected.drop("fields"), size("other_fields") > 0
    )
    elements = materialize(observed, "elements")
    valid_elements = errors = elements
    if _is_chunked(responses):
        errors = materialize_workbook_errors(elements, ["response_id"])
        valid_elements = filter_valid_workbooks(elements, ["response_id"], errors)
    index_df = observations(valid_elements, selection, keep=["other_fields"])

    extra_fields = index_df.where(lit(get_extra_field_row_count() > 0)).select(
        explode("other_fields")
    )
    extra_headers = {
        f"other_{i}": label
        for i, label in enumerate(collect_pivot_labels(extra_fields, "key", ["key"]))
    }
    wide_df = index_df.withColumns(
        {name: col("other_fields")[label] for name, label in extra_headers.items()}
    )
    run_concurrently(
        responses.sparkSession,
        lambda: sink_delimited(
            wide_df, f"{root}/services_index", PUBLISHED_HEADINGS | extra_headers
        ),
        lambda: write_rejection_report(errors, ["response_id"], root, "services_index"),
    )
    return index_df.drop("fetched_at", "other_fields", *DESCRIPTIVE_LABELS)


def services_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Publish the selected state and national observations from all responses, and report malformed responses."""
    return publish_index(
        read_table(spark, data_dir, "survey_responses"),
        selection,
        resolve_output_root(spark, output_dir),
    )


def services_index_from_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Publish the services table directly from response files of any size under ``landing_dir/survey``."""
    response_files = FileTree(spark, landing_dir, AREA, "*.json")
    root = resolve_output_root(spark, output_dir)
    return publish_index(
        select_response_chunks(response_files, selection, root, "survey_files"),
        selection,
        root,
    )


def services_distinct_labels(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Return the distinct variables and index types for the dashboard's filters, with row and territory counts."""
    rows = observations(
        parse_selected_responses(
            read_table(spark, data_dir, "survey_responses"), selection
        ),
        selection,
    )
    counts = rows.groupBy("territorio_codigo", "variavel", "tipo_indice").count()
    labels = counts.unpivot(
        ["territorio_codigo", "count"], ["variavel", "tipo_indice"], "field", "label"
    )
    return labels.groupBy("field", "label").agg(
        F.sum("count").alias("observations"),
        count_distinct("territorio_codigo").alias("territories"),
    )
