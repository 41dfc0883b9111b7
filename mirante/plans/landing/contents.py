"""Extract the contents of the archives and workbooks in the ``landing_files`` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, posexplode, sha2

from mirante.operators.sizing import spread
from mirante.sinks.publish import (
    resolve_output_root,
    write_rejection_report,
    sink_table,
)
from mirante.sources.archives import scan_zip_members
from mirante.sources.tables import read_table
from mirante.sources.workbooks import scan_workbook_sheets, filter_valid_workbooks
from mirante.workspace import materialize


def _read_delivered_files(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    files = read_table(spark, data_dir, "landing_files").where(
        col("file_path").endswith(suffix)
    )
    return spread(files.select("file_path", "content"), "file_path")


def archive_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the members of all ZIP archives with their content, and return their sizes and SHA-256 digests.

    An archive that cannot be fully read produces a single row with ``member_no`` 0.
    """
    members = scan_zip_members(
        _read_delivered_files(spark, data_dir, ".zip"), all_or_nothing=True
    )
    with_metadata = members.withColumns(
        {"size_bytes": length("content").cast("bigint"), "sha256": sha2("content", 256)}
    )
    return sink_table(
        with_metadata, f"{resolve_output_root(spark, output_dir)}/archive_members"
    ).drop("content", "problem")


def workbook_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheets: Sequence[str | int] | None = None,
) -> DataFrame:
    """Return every non-empty workbook cell with its original position, and report unreadable workbooks.

    ``sheets`` selects sheets by name or 1-based position, so ``[1]`` is the first sheet.
    """
    rows = materialize(
        scan_workbook_sheets(_read_delivered_files(spark, data_dir, ".xlsx"), sheets),
        "sheet-rows",
    )
    write_rejection_report(
        rows, ["file_path"], resolve_output_root(spark, output_dir), "workbook_cells"
    )
    cells = filter_valid_workbooks(rows, ["file_path"]).select(
        "*", posexplode("cells").alias("index", "value")
    )
    cells = cells.dropna(subset="value")
    return cells.selectExpr(
        "file_path", "sheet_no", "row_no", "index + 1 AS col_no", "sheet", "value"
    )
