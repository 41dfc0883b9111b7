"""Publish delimited text for the dashboard, Parquet for analysts, and dated snapshots in either format.

``write_delimited`` and ``write_table`` write to an empty folder and count rows during the write. The ``sink_``
functions write to a staging folder, which then replaces the previous output.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from mirante import folders
from mirante.operators.tasks import observe_row_count, run_concurrently
from mirante.sinks.mirrors import mirror
from mirante.sinks.swaps import recover_pending_swaps, replacing
from mirante.sources.delimited import CSV_OPTIONS
from mirante.workspace import create_temp_folder

# A fixed default keeps calls without a run date reproducible. The CLI passes the current date.
DEFAULT_RUN_DATE = date(2024, 7, 31)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LOSSLESS_CSV_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new temporary folder in the workspace for a trial run."""
    return output_dir or create_temp_folder(spark, "output")


def deduplicate_headers(headings: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate headers, ignoring case, since Spark rejects names that differ only in case."""
    seen, result = set(), []
    for header in headings:
        candidate, suffix = header, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{header} ({suffix})"
        seen.add(candidate.lower())
        result.append(candidate)
    return result


class WriteMetadata(NamedTuple):
    """Metadata saved with each write: the row count (``records``) and a column-to-header mapping (``headings``)."""

    records: int
    headings: dict[str, str]


def read_write_metadata(spark: SparkSession, path: str) -> WriteMetadata:
    return WriteMetadata(**json.loads(folders.read_text(spark, f"{path}/_RECEIPT")))


def save_write_metadata(
    spark: SparkSession, folder: str, metadata: WriteMetadata
) -> None:
    folders.create_text_file(
        spark, f"{folder}/_RECEIPT", json.dumps(metadata._asdict())
    )


def _write_with_metadata(
    rows: DataFrame,
    folder: str,
    column_names: Iterable[str],
    save: Callable[[DataFrameWriter], None],
) -> None:
    observed, get_row_count = observe_row_count(rows)
    save(observed.write.mode("append"))
    metadata = WriteMetadata(
        get_row_count(),
        {
            name: header.removeprefix(_BYTE_ORDER_MARK)
            for name, header in zip(column_names, rows.columns)
        },
    )
    save_write_metadata(rows.sparkSession, folder, metadata)


def write_delimited(
    rows: DataFrame,
    folder: str,
    headings: Mapping[str, str] | None = None,
    bom: bool = False,
) -> None:
    """Write semicolon-delimited UTF-8 files with a header row, one file per task.

    ``headings`` selects columns and maps them to display names. Nulls and empty strings are both written as empty
    fields; all other strings round-trip exactly. ``bom`` starts each file with the byte order mark that spreadsheet
    programs need to recognise UTF-8.
    """
    headers = deduplicate_headers(headings.values() if headings else rows.columns)
    if bom:
        headers[0] = _BYTE_ORDER_MARK + headers[0]
    output_df = (rows.select(*headings) if headings else rows).toDF(*headers)
    _write_with_metadata(
        output_df,
        folder,
        headings or rows.columns,
        lambda writer: writer.csv(folder, **_LOSSLESS_CSV_OPTIONS, emptyValue=""),
    )


def write_table(rows: DataFrame, folder: str, partition_by: str | None = None) -> None:
    """Write Parquet. Rebalancing on ``partition_by`` avoids small files and splits skewed partitions."""
    output_df = rows.hint("rebalance", partition_by) if partition_by else rows
    _write_with_metadata(
        output_df,
        folder,
        rows.columns,
        lambda writer: writer.parquet(folder, partitionBy=partition_by),
    )


def sink_delimited(
    rows: DataFrame,
    path: str,
    headings: Mapping[str, str] | None = None,
    bom: bool = False,
) -> None:
    """Overwrite ``path`` with the output of ``write_delimited``."""
    with replacing(rows.sparkSession, path) as (staging_dir,):
        write_delimited(rows, staging_dir, headings, bom)


def read_published(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the output of ``sink_delimited``, matching the columns of ``schema`` by position.

    Without a schema, columns are read as strings under their original names, with the header in ``heading`` metadata.
    """
    if schema is None:
        headers = read_write_metadata(spark, path).headings.items()
        schema = StructType(
            [
                StructField(name, StringType(), metadata={"heading": header})
                for name, header in headers
            ]
        )
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def write_parquet_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    partition_by: str | None = None,
) -> list[DataFrame]:
    """Overwrite the given paths with Parquet tables in one all-or-nothing commit, and return the tables read back."""
    with replacing(spark, *tables) as staging_dirs:
        run_concurrently(
            spark,
            *(
                partial(write_table, *write_args, partition_by)
                for write_args in zip(tables.values(), staging_dirs)
            ),
        )
    return [
        spark.read.schema(rows.schema).parquet(path).to(rows.schema.toNullable())
        for path, rows in tables.items()
    ]


def sink_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite ``path`` with a Parquet table and return the table read back."""
    return write_parquet_tables(rows.sparkSession, {path: rows}, partition_by)[0]


def write_rejection_report(
    rows: DataFrame, key_columns: Sequence[str], root: str, job: str
) -> None:
    """Write each distinct non-null ``problem`` to ``root/rejected/job``, with the ``key_columns`` identifying its input."""
    rejected = rows.dropna(subset="problem").select(*key_columns, "problem")
    sink_delimited(rejected.distinct(), f"{root}/rejected/{job}")


def _snapshot_partition_paths(destinations: Sequence[str], run_date: date) -> list[str]:
    return [
        f"{destination}/run_date={run_date.isoformat()}" for destination in destinations
    ]


def write_dated_snapshot(
    rows: DataFrame,
    destinations: Sequence[str],
    run_date: date,
    write: Callable = write_delimited,
    **options,
) -> None:
    """Overwrite the ``run_date`` partition in every destination with ``rows``, leaving other partitions unchanged.

    Rows are written once to a staging folder, and the files are copied to the other destinations before any partition
    is swapped. A failed write therefore changes nothing, and a run interrupted during the renames can be recovered.
    Snapshot files are immutable, so destinations on the same volume as the first use hard links.
    """
    with replacing(
        rows.sparkSession, *_snapshot_partition_paths(destinations, run_date)
    ) as (primary_dir, *replica_dirs):
        write(rows, primary_dir, **options)
        if replica_dirs:
            mirror(rows.sparkSession, primary_dir, replica_dirs, link=True)


def recover_snapshots(spark: SparkSession, destinations: Sequence[str]) -> list[str]:
    """Complete an interrupted snapshot commit for any run date, as the next run would, and return its folders."""
    return recover_pending_swaps(
        spark, *_snapshot_partition_paths(destinations, date.min)
    )
