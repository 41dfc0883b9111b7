"""Ingest and validate raw employment text files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    replace,
    size,
    when,
)

from mirante.operators.tasks import run_concurrently
from mirante.plans.employment.codebooks import HOME_STATE
from mirante.plans.employment.enriched import (
    enrich_ledger,
    publish_enriched,
    read_name_lists,
)
from mirante.plans.employment.ledger import (
    SOURCE_HEADINGS,
    is_in_state,
    has_feed_token,
    check_file_name,
    publish_ledger,
    reverse_cancellation_signs,
    tag_feeds,
)
from mirante.plans.employment.measures import net_balance
from mirante.sinks.publish import (
    DEFAULT_RUN_DATE,
    resolve_output_root,
    write_rejection_report,
)
from mirante.sources.delimited import (
    DelimitedFiles,
    validate_header,
    missing_headings,
    split_fields,
)
from mirante.sources.lines import (
    split_into_blocks,
    decode_text,
    filled_lines,
    extract_first_line,
    read_first_lines,
    read_blocks,
)
from mirante.sources.records import SEPARATOR
from mirante.sources.tables import MOVEMENT_COLUMNS, read_table
from mirante.sources.tree import FileTree
from mirante.workspace import materialize

LANDING_AREA = "employment"
NULL_TOKENS = ("NA", "nan")


def open_movement_files(landing: FileTree) -> tuple[DelimitedFiles, DataFrame]:
    """Return a file reader and the headers of files with a feed token, with ``problem`` set for invalid files."""
    reader = DelimitedFiles(landing.part(LANDING_AREA, ".txt"))
    problem = coalesce(
        check_file_name("file_path"), validate_header(SOURCE_HEADINGS.values())
    )
    return reader, reader.headers.where(has_feed_token("file_path")).withColumn(
        "problem", problem
    )


def build_ledger_from_files(
    reader: DelimitedFiles, files: DataFrame, state: int | None
) -> DataFrame:
    """Build the signed ledger from the valid files. The state filter is pushed down to the reader."""
    valid_files = tag_feeds(files.where("problem IS NULL"), "file_path")
    records = reader.read(
        SOURCE_HEADINGS,
        valid_files,
        NULL_TOKENS,
        types=MOVEMENT_COLUMNS,
        where=is_in_state(state),
    )
    return reverse_cancellation_signs(
        records.select("file_path", *MOVEMENT_COLUMNS, "tipo")
    )


def employment_ledger_from_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    state: int | None = None,
) -> DataFrame:
    """Publish the signed ledger from the files under ``landing_dir/employment``, optionally filtered by state."""
    reader, files = open_movement_files(FileTree(spark, landing_dir, LANDING_AREA))
    ledger = build_ledger_from_files(reader, files, state)
    root = resolve_output_root(spark, output_dir)
    run_concurrently(
        spark,
        lambda: publish_ledger(ledger, root, run_date),
        lambda: write_rejection_report(files, ["file_path"], root, "employment_ledger"),
    )
    return ledger


def employment_enriched_from_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    mirror_dirs: Sequence[str] | None = None,
    state: int | None = None,
) -> DataFrame:
    """Publish the enriched ledger from the files under ``landing_dir/employment``, optionally filtered by state."""
    reader, files = open_movement_files(FileTree(spark, landing_dir, LANDING_AREA))
    enriched = enrich_ledger(
        build_ledger_from_files(reader, files, state),
        read_name_lists(spark, data_dir),
        keep=["file_path"],
    )
    root = resolve_output_root(spark, output_dir)
    write_rejection_report(files, ["file_path"], root, "employment_enriched")
    publish_enriched(enriched, root, mirror_dirs, run_date)
    return enriched


def delivery_balance_preview(
    spark: SparkSession, landing_dir: str, state: int = HOME_STATE
) -> DataFrame:
    """Preview what each file under ``landing_dir/employment`` would add to one state's monthly totals if ingested."""
    ledger = build_ledger_from_files(
        *open_movement_files(FileTree(spark, landing_dir, LANDING_AREA)), state
    )
    grouped = ledger.groupBy("file_path", "tipo", "competenciamov")
    return grouped.agg(count("*").alias("movements"), net_balance().alias("saldo"))


def _count_separators(column: str) -> Column:
    return octet_length(column) - octet_length(replace(column, lit(SEPARATOR)))


def _select_files_to_profile(files: DataFrame) -> DataFrame:
    """Select the files that belong to exactly one feed, adding the header's separator count as ``width``."""
    return (
        tag_feeds(files, "file_path")
        .withColumn("width", _count_separators("header"))
        .drop("header")
    )


def check_movement_files(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """Validate each file's name and ``header``, and count the lines whose separator count differs from ``width``."""
    ragged_count = count_if(_count_separators("line") != col("width")).alias(
        "ragged_lines"
    )
    line_counts = (
        filled_lines(blocks)
        .groupBy("file_path")
        .agg(count("*").alias("filled_lines"), ragged_count)
    )
    file_stats = (
        files.select("file_path", "header")
        .join(line_counts, "file_path", "left")
        .fillna(0)
        .withColumn("headings", split_fields("header"))
        .withColumn("missing", size(missing_headings(SOURCE_HEADINGS.values())))
    )
    status = (
        when(~has_feed_token("file_path"), "ignored")
        .when(isnotnull(check_file_name("file_path")), "ambiguous")
        .when(isnull("header"), "empty")
        .when(col("missing") > 0, "missing_columns")
        .otherwise("ok")
    )
    count_exprs = {
        "missing_headings": "missing",
        "extra_headings": f"size(headings) - ({len(SOURCE_HEADINGS)} - missing)",
        "data_lines": "filled_lines - if(header = '', 0, 1)",
        "ragged_lines": "ragged_lines",
    }
    return file_stats.withColumn("status", status).selectExpr(
        "file_path",
        "status",
        *(
            f"if(status IN ('ok', 'missing_columns'), {expr}, NULL) AS {name}"
            for name, expr in count_exprs.items()
        ),
    )


def movement_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the employment files in the ``landing_files`` table before they are loaded."""
    files = read_table(spark, data_dir, "landing_files").where(
        col("file_path").startswith(f"{LANDING_AREA}/")
    )
    decoded = files.select(
        "file_path", decode_text("content").alias("text")
    ).withColumn("header", extract_first_line("text"))
    return check_movement_files(
        decoded, split_into_blocks(_select_files_to_profile(decoded))
    )


def movement_folder_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validate the files under ``landing_dir/employment`` before they are loaded."""
    tree = FileTree(spark, landing_dir, LANDING_AREA)
    files = materialize(read_first_lines(tree), "headers")
    return check_movement_files(
        files, read_blocks(tree, _select_files_to_profile(files))
    )
