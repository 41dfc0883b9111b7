"""Ingest raw registry files, delivered as ZIP archives of workbooks or as one CSV file per category."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from mirante.functions.numbers import parse_integer
from mirante.functions.text import base_name, strip_suffix
from mirante.operators.reshape import promote_header
from mirante.operators.tasks import repartition_for_compute
from mirante.plans.providers.registry import (
    ENTRY_HEADINGS,
    build_directory,
    publish_directory,
)
from mirante.sinks.publish import (
    DEFAULT_RUN_DATE,
    deduplicate_headers,
    resolve_output_root,
    write_rejection_report,
    sink_table,
)
from mirante.sources.archives import list_zip_members, list_file_sources
from mirante.sources.delimited import DelimitedFiles, validate_header
from mirante.sources.tables import (
    conform_to_schema,
    read_table,
    get_column_types,
    table_path,
)
from mirante.sources.tree import FileTree
from mirante.sources.workbooks import (
    FIRST_SHEET,
    scan_workbook_sheets,
    filter_valid_workbooks,
)
from mirante.workspace import materialize, persisted

AREA = "registry"
MEMBER_KEY = ("file_path", "member_no")
NULL_TOKENS = ("NA",)
KNOWN_HEADINGS = {
    "certificado": "Número do Certificado",
    **ENTRY_HEADINGS,
    "leitos": "Leitos",
    "idiomas": "Idiomas",
}


def scan_registry_archives(landing: FileTree) -> DataFrame:
    """Read the first sheet of every archived workbook, emitting a ``problem`` row for each unreadable input.

    Only member locations are shuffled; each member's content is fetched by the task that decodes it.
    """
    archives = repartition_for_compute(
        list_file_sources(landing.part(AREA, ".zip")), "file_path"
    )
    members = (
        list_zip_members(archives, ".xlsx")
        .drop("size_bytes")
        .withColumn("member_name", base_name("member_name"))
    )
    members = materialize(
        members.where("member_name IS NULL OR NOT startswith(member_name, '~')"),
        "members",
    )
    rows = scan_workbook_sheets(
        repartition_for_compute(
            members.where("problem IS NULL").drop("problem"), *MEMBER_KEY
        ),
        FIRST_SHEET,
    )
    listing_errors = members.dropna(subset="problem").drop("source")
    return rows.drop("sheet_no", "sheet").unionByName(
        listing_errors, allowMissingColumns=True
    )


def provider_registry_from_archives(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Publish the provider directory directly from the ZIP archives under ``landing_dir/registry``."""
    output_root = resolve_output_root(spark, output_dir)
    # The raw rows contain tour guide PII, so they are cached but never written out.
    with persisted(
        scan_registry_archives(FileTree(spark, landing_dir, AREA))
    ) as raw_rows:
        write_rejection_report(
            raw_rows, ["file_path", "member_name"], output_root, "provider_registry"
        )
        entries = promote_header(
            filter_valid_workbooks(raw_rows, MEMBER_KEY), MEMBER_KEY, ENTRY_HEADINGS
        )
        lineage_cols = ["file_path", "member_name", "row_no", "codibge"]
        municipalities = read_table(spark, data_dir, "municipalities")
        directory = materialize(
            build_directory(entries, municipalities, run_date, keep=lineage_cols),
            "directory",
        )
    publish_directory(directory, output_root)
    return directory


def open_category_files(landing: FileTree) -> DelimitedFiles:
    return DelimitedFiles(landing.part(AREA, ".csv"), multiline=True)


def parse_registry_entries(
    landing: FileTree, sheet_rows: DataFrame, problems: DataFrame | None = None
) -> DataFrame:
    """Parse and union the non-blank entries from the ``scan_registry_archives`` output and the category CSV files."""
    archive_entries = promote_header(
        filter_valid_workbooks(sheet_rows, MEMBER_KEY, problems),
        MEMBER_KEY,
        KNOWN_HEADINGS,
    )
    csv_entries = open_category_files(landing).read(KNOWN_HEADINGS, None, NULL_TOKENS)
    member_name = concat(strip_suffix(base_name("file_path"), ".csv"), lit(".xlsx"))
    csv_entries = csv_entries.withColumns(
        {"member_no": lit(0), "member_name": member_name, "row_no": col("record_no")}
    )
    entries = archive_entries.unionByName(csv_entries.drop("record_no")).withColumn(
        "certificado", parse_integer("certificado")
    )
    return entries.dropna(how="all", subset=["certificado", *ENTRY_HEADINGS])


def provider_csv_stack(
    spark: SparkSession, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the category CSV files under ``landing_dir/registry`` into one table with a merged schema.

    Known headers are mapped to their standard column names and returned. Extra columns are only stored, under
    their source headers.
    """
    reader = open_category_files(FileTree(spark, landing_dir, AREA))
    known_cols = ["file_path", "record_no", "categoria", *KNOWN_HEADINGS]
    extra_headers = [
        header
        for header in reader.all_headings()
        if header not in KNOWN_HEADINGS.values()
    ]
    extra_cols = {f"other_{i}": header for i, header in enumerate(extra_headers)}

    files = reader.headers.withColumn(
        "categoria", strip_suffix(base_name("file_path"), ".csv")
    )
    records = reader.read(
        {**KNOWN_HEADINGS, **extra_cols}, files, NULL_TOKENS, numbered=True
    )
    combined = records.select(*known_cols, *extra_cols).toDF(
        *deduplicate_headers([*known_cols, *extra_headers])
    )
    return sink_table(
        combined, f"{resolve_output_root(spark, output_dir)}/provider_csv_stack"
    ).select(*known_cols)


def provider_text_import(
    spark: SparkSession, data_dir: str, export_dir: str
) -> DataFrame:
    """Rebuild the ``provider_rows`` table in ``data_dir`` from its CSV export. Files can be any size.

    Columns are resolved by name. Files with a missing column are reported and skipped.
    """
    reader = DelimitedFiles(FileTree(spark, export_dir, "", "*.csv"), multiline=True)
    column_types = get_column_types("provider_rows") | {"edition": "string"}
    files = reader.headers.withColumn("problem", validate_header(column_types))
    write_rejection_report(files, ["file_path"], data_dir, "provider_text_import")
    records = reader.read(
        dict(zip(column_types, column_types)),
        files.where("problem IS NULL"),
        types=column_types,
    )
    rows = conform_to_schema(
        records.withColumn("edition", col("edition").try_cast("date")), "provider_rows"
    )
    return sink_table(rows, table_path(data_dir, "provider_rows"))
