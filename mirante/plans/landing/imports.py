"""Ingest landing files into the input tables, so that they are decoded only once for all jobs."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    regexp_extract,
    size,
    struct,
    to_date,
    trunc,
    when,
)

from mirante import folders
from mirante.functions.months import is_month_text
from mirante.functions.text import base_name
from mirante.operators.lookups import join_group_records
from mirante.operators.ordered import (
    ARRIVAL_COLUMNS,
    get_block_id,
    number_files_by_arrival,
    add_row_number,
)
from mirante.operators.tasks import run_concurrently
from mirante.plans.employment import files as employment
from mirante.plans.employment.ledger import SOURCE_HEADINGS
from mirante.plans.providers import files as registry
from mirante.plans.revenue import outputs as revenue
from mirante.plans.services import index as services
from mirante.plans.wellbeing import indicators as wellbeing
from mirante.sinks.publish import write_rejection_report, write_parquet_tables
from mirante.sources.responses import scan_saved_responses
from mirante.sources.tables import MOVEMENT_COLUMNS, conform_to_schema, table_path
from mirante.sources.tree import FileTree
from mirante.sources.workbooks import (
    filter_valid_workbooks,
    materialize_workbook_errors,
)
from mirante.workspace import materialize


def _movements(landing: FileTree, root: str) -> DataFrame:
    """Load job movements, taking the release month from the first number of exactly six digits in the file name."""
    reader, files = employment.open_movement_files(landing)
    write_rejection_report(files, ["file_path"], root, "job_movements")
    release_month = regexp_extract(base_name("file_path"), r"(?<!\d)\d{6}(?!\d)", 0)
    valid_files = files.where("problem IS NULL").withColumn(
        "competenciadec", when(is_month_text(release_month), release_month)
    )
    records = reader.read(
        SOURCE_HEADINGS,
        valid_files,
        employment.NULL_TOKENS,
        numbered=True,
        types=MOVEMENT_COLUMNS,
    )
    return records.withColumns(
        {"source_file": col("file_path"), "line_no": col("record_no")}
    )


def _last_quarter_end(timestamp_column: str) -> Column:
    return trunc(to_date(timestamp_column) + 1, "quarter") - 1


def load_registry_entries(
    landing: FileTree, sheet_rows: DataFrame, root: str
) -> DataFrame:
    """Parse the registry entries, using a single scan for unreadable workbooks to both report and exclude them."""
    errors = materialize_workbook_errors(
        sheet_rows, [*registry.MEMBER_KEY, "member_name"]
    )
    write_rejection_report(errors, ["file_path", "member_name"], root, "provider_rows")
    return registry.parse_registry_entries(landing, sheet_rows, errors)


def _load_providers(landing: FileTree, root: str) -> DataFrame:
    """Load registry entries from workbooks and text files, assigning each to the last quarter ended on arrival."""
    sheet_rows = materialize(registry.scan_registry_archives(landing), "sheet-rows")
    entries = load_registry_entries(landing, sheet_rows, root).withColumn(
        "edition", _last_quarter_end("received_at")
    )
    entries = materialize(entries, "entries")
    workbook_key = [*ARRIVAL_COLUMNS, "member_no"]
    return add_row_number(
        entries,
        [],
        [*workbook_key, "row_no"],
        struct(*workbook_key, get_block_id("row_no")),
        into="row_id",
    )


def load_revenue_workbooks(landing: FileTree, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty rows of all revenue workbooks, and the workbooks numbered in arrival order.

    Unreadable workbooks are reported. They get no ``workbook_id``, so the join drops their rows.
    """
    sheet_rows = revenue.scan_revenue_workbooks(landing)
    has_cells = size("cells") > 0
    statuses = sheet_rows.where(has_cells | isnotnull("problem")).select(
        *ARRIVAL_COLUMNS, "problem"
    )
    statuses = materialize(statuses.distinct(), "workbook-outcomes")
    write_rejection_report(statuses, ["file_path"], root, "revenue_sheet_rows")
    valid_workbooks = filter_valid_workbooks(
        statuses, ["file_path"], problems=statuses.dropna(subset="problem")
    )
    numbered_workbooks = number_files_by_arrival(
        valid_workbooks, "workbook_id"
    ).withColumn("file_name", base_name("file_path"))
    workbooks = materialize(numbered_workbooks, "workbooks")
    return (
        join_group_records(
            sheet_rows.where(has_cells).drop("problem"),
            workbooks,
            ARRIVAL_COLUMNS,
            get_block_id("row_no"),
        ),
        workbooks,
    )


def _load_sheet_rows(landing: FileTree, root: str) -> DataFrame:
    return load_revenue_workbooks(landing, root)[0]


def delivered_indicators(landing: FileTree, root: str) -> DataFrame:
    """Load the rows of all well-being files, and report files that lack a required header."""
    indicators, files = wellbeing.scan_indicator_files(landing)
    write_rejection_report(files, ["file_path"], root, "wellbeing_indicators")
    return indicators


def delivered_responses(landing: FileTree, root: str) -> DataFrame:
    """Load all saved responses, numbered in arrival order, and report files that are not valid responses."""
    files = scan_saved_responses(landing.part(services.AREA, ".json"))
    write_rejection_report(files, ["file_path"], root, "survey_responses")
    return files.where("problem IS NULL")


# Table name -> (id column, landing folder, loader function).
_IMPORTS = {
    "job_movements": ("line_no", employment.LANDING_AREA, _movements),
    "provider_rows": ("row_id", registry.AREA, _load_providers),
    "revenue_sheet_rows": ("workbook_id", revenue.AREA, _load_sheet_rows),
    "wellbeing_indicators": ("area_id", wellbeing.AREA, delivered_indicators),
    "survey_responses": ("response_id", services.AREA, delivered_responses),
}


def find_landing_areas(spark: SparkSession, landing_dir: str) -> dict[str, str]:
    """Map table names to the folders present in ``landing_dir``. Raises ``FileNotFoundError`` if there are none."""
    areas = {
        name: area
        for name, (_, area, _) in _IMPORTS.items()
        if folders.exists(spark, f"{landing_dir}/{area}")
    }
    if not areas:
        raise FileNotFoundError(f"{landing_dir} has no folder of deliveries.")
    return areas


def _load_landing_table(delivered: FileTree, data_dir: str, name: str) -> DataFrame:
    _, _, loader = _IMPORTS[name]
    return conform_to_schema(loader(delivered, data_dir), name, *ARRIVAL_COLUMNS)


def _cast_to_string(column: str) -> Column:
    return (
        array_join(column, "|", "")
        if column == "cells"
        else coalesce(col(column).cast("string"), lit(""))
    )


def _serialize_records(name: str, table: DataFrame) -> DataFrame:
    id_column = _IMPORTS[name][0]
    data_columns = table.drop(
        id_column, "source_file", "fetched_at", *ARRIVAL_COLUMNS
    ).columns
    rows = table.select(
        lit(name),
        "file_path",
        "received_at",
        id_column,
        concat_ws("|", *map(_cast_to_string, data_columns)),
    )
    return rows.toDF("target", "file_path", "received_at", "id", "record")


def import_deliveries(
    spark: SparkSession, data_dir: str, landing_dir: str
) -> DataFrame:
    """Build the input table in ``data_dir`` for each subject area that has a folder in ``landing_dir``.

    A file's arrival time is its modification time, and ids follow that order, so reruns are idempotent. Rows are
    stored raw, with the file path and arrival time appended to the table's columns. No table is replaced until all
    have been written. Unreadable files are reported in ``data_dir/rejected``. Returns every stored row with its
    table, file, id, and remaining fields joined by ``|``.
    """
    areas = find_landing_areas(spark, landing_dir)
    table_names = list(areas)
    landing = FileTree(spark, landing_dir, list(areas.values()))
    loaders = [
        partial(_load_landing_table, landing.part(area, ""), data_dir, name)
        for name, area in areas.items()
    ]
    tables = run_concurrently(spark, *loaders)
    written_tables = write_parquet_tables(
        spark, {table_path(data_dir, name): df for name, df in zip(table_names, tables)}
    )
    return reduce(DataFrame.union, map(_serialize_records, table_names, written_tables))
