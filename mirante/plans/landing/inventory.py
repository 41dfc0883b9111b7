"""Inventory and validation jobs for inspecting landing files before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    regexp_extract,
    size,
    when,
)

from mirante.functions.months import is_month_text
from mirante.functions.numbers import parse_money, sum_or_zero
from mirante.functions.text import base_name
from mirante.operators.tasks import repartition_for_compute
from mirante.plans.services import index as services
from mirante.sources.archives import (
    list_zip_members,
    list_file_sources,
    verify_zip_members,
)
from mirante.sources.json_arrays import read_array_splits
from mirante.sources.responses import split_saved_responses, parse_responses
from mirante.sources.tree import FileTree
from mirante.sources.workbooks import scan_workbook_sheets


def landing_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count landing files and bytes by top-level folder, file extension and arrival month, using only metadata.

    A missing or unusually small month indicates a missed delivery. Separate counts cover empty files and hidden
    files, which most tools skip because a path component starts with a dot or an underscore.
    """
    files = FileTree(spark, landing_dir, "").listing
    area = regexp_extract("file_path", r"\A([^/]*)/", 1).alias("area")
    extension = regexp_extract("file_path", r"\.([^./]*)\z", 1).alias("kind")
    return files.groupBy(
        area,
        extension,
        expr("year(received_at) * 100 + month(received_at) AS arrival_month"),
    ).agg(
        count("*").alias("files"),
        F.sum("size").alias("size_bytes"),
        F.max("size").alias("largest_bytes"),
        count_if(col("size") == 0).alias("empty_files"),
        count_if(col("file_path").rlike(r"(\A|/)[._]")).alias("hidden_files"),
    )


def _select_files_by_suffix(landing: FileTree, suffix: str) -> DataFrame:
    return repartition_for_compute(
        list_file_sources(landing.where(col("file_path").endswith(suffix))).drop(
            "received_at"
        ),
        "file_path",
    )


def archive_folder_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Verify the checksum of every member of every ZIP archive under ``landing_dir``.

    Returns each member's uncompressed size and an ``is_sound`` flag. An archive with an unreadable central directory
    yields one row with ``member_no`` 0. Archives and members can be any size, as neither is fully loaded into memory.
    """
    members = verify_zip_members(
        _select_files_by_suffix(FileTree(spark, landing_dir, ""), ".zip")
    )
    return members.withColumn("is_sound", isnull("problem"))


def workbook_sheet_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile each non-empty sheet of every workbook under ``landing_dir``, including workbooks in ZIP archives.

    A new, renamed or unusually wide sheet indicates schema drift. ``member_no`` is 0 for a standalone workbook.
    Lock files are skipped, and read errors are reported in ``problem``.
    """
    landing = FileTree(spark, landing_dir, "")
    workbook_key = ["file_path", "member_no", "name"]
    files = _select_files_by_suffix(landing, ".xlsx").withColumns(
        {"member_no": lit(0), "name": base_name("file_path")}
    )
    members = list_zip_members(
        _select_files_by_suffix(landing, ".zip"), ".xlsx"
    ).withColumn("name", base_name("member_name"))
    workbooks = files.unionByName(
        members.where("problem IS NULL").select(*files.columns)
    )
    rows = scan_workbook_sheets(
        repartition_for_compute(
            workbooks.where(~col("name").startswith("~")), *workbook_key
        )
    )
    return rows.groupBy(*workbook_key, "sheet_no", "sheet").agg(
        count_if(size("cells") > 0).alias("filled_rows"),
        sum_or_zero(array_size(array_compact("cells"))).alias("filled_cells"),
        F.max(array_size("cells")).alias("last_column"),
        F.min("problem").alias("problem"),
    )


def survey_folder_check(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Validate the API responses for all tables under ``landing_dir/survey`` to find those that need refetching.

    Returns each file's table code, territorial level and ``is_sound`` flag. Valid files also report their data
    element count (``elements``), suppressed or non-numeric value count (``withheld``), and first and last month.
    Invalid files report a ``problem``. No task loads a full response into memory.
    """
    responses = FileTree(spark, landing_dir, services.AREA, "*.json")
    splits = split_saved_responses(responses)
    file_key = ["file_path", "table_code", "territorial_level"]
    bodies = read_array_splits(responses, splits.where("problem IS NULL")).select(
        *file_key, "body"
    )
    elements = parse_responses(
        bodies, {name: services.LABELS[name] for name in ("mes", "valor")}
    )
    rows = elements.unionByName(
        splits.select(*file_key, "problem"), allowMissingColumns=True
    )

    is_data_element = col("element_no") > 0
    month = when(is_month_text("mes"), col("mes").try_cast("int"))
    metrics = {
        "elements": count_if(is_data_element),
        "withheld": count_if(is_data_element & isnull(parse_money("valor"))),
        "first_month": F.min(month),
        "last_month": F.max(month),
    }
    is_valid = count("problem") == 0
    return rows.groupBy(*file_key).agg(
        is_valid.alias("is_sound"),
        *(when(is_valid, metric).alias(name) for name, metric in metrics.items()),
        F.min("problem").alias("problem"),
    )
