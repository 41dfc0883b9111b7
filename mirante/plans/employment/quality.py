"""Data quality checks on raw employment data: row validation and duplicate file detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    conv,
    count,
    greatest,
    inline,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from mirante.functions.months import is_valid_month
from mirante.functions.numbers import parse_money
from mirante.operators.lookups import filter_by_keys, with_group_stats
from mirante.plans.employment.ledger import (
    LEDGER_COLUMNS,
    ROW_ID,
    read_movements,
    reverse_cancellation_signs,
    tag_feeds,
)
from mirante.plans.employment.measures import is_hiring, is_separation
from mirante.sinks.publish import resolve_output_root, write_parquet_tables
from mirante.sources.tables import MOVEMENT_COLUMNS
from mirante.workspace import materialize


def _build_validation_rules() -> list[tuple[str, str, Column]]:
    """Return (rule name, checked column, violation condition) tuples. The conditions never evaluate to null."""
    sign = col("saldomovimentacao")

    def is_true(condition: Column) -> Column:
        return coalesce(condition, lit(False))

    return [
        ("month", "competenciamov", ~is_true(is_valid_month(col("competenciamov")))),
        ("sign", "saldomovimentacao", ~is_true(sign.isin(1, -1))),
        ("type", "tipomovimentacao", ~is_true(is_hiring() | is_separation())),
        (
            "direction",
            "tipomovimentacao",
            is_true(is_hiring() & (sign == -1) | is_separation() & (sign == 1)),
        ),
        (
            "wage",
            "salario",
            is_true(col("salario") != "") & isnull(parse_money("salario")),
        ),
    ]


def split_valid_invalid(tagged_movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows as a signed ledger, and each invalid row once, unchanged, with its ``broken_rules``."""
    rules = _build_validation_rules()
    rows = tagged_movements.select(*LEDGER_COLUMNS)
    is_invalid = greatest(*(is_violated for _, _, is_violated in rules))
    violations = (
        when(
            is_violated,
            struct(
                lit(rule).alias("rule"), col(column).cast("string").alias("bad_value")
            ),
        )
        for rule, column, is_violated in rules
    )
    quarantined = rows.where(is_invalid).withColumn(
        "broken_rules", array_compact(array(*violations))
    )
    return reverse_cancellation_signs(rows.where(~is_invalid)), quarantined


def movement_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid ledger rows, quarantine the invalid ones, and return one row per rule violation."""
    valid_rows, quarantined = split_valid_invalid(
        tag_feeds(read_movements(spark, data_dir))
    )
    root = resolve_output_root(spark, output_dir)
    _, stored_quarantine = write_parquet_tables(
        spark,
        {
            f"{root}/clean_movements": valid_rows,
            f"{root}/quarantined_movements": quarantined,
        },
    )
    return stored_quarantine.select(*ROW_ID, inline("broken_rules"))


def _find_digest_matches(movements: DataFrame, digests: Sequence[Column]) -> DataFrame:
    """Find files with the same record count and digest sums, adding the earliest of each group as ``original_file``.

    Summing is order-independent but sensitive to duplicate rows, and allows partial aggregation before the shuffle.
    """
    fingerprint = array(*(F.sum(digest.cast("decimal(20,0)")) for digest in digests))
    file_fingerprints = movements.groupBy("source_file").agg(
        count("*").alias("records"),
        fingerprint.alias("fingerprint"),
        F.min("received_at").alias("received_at"),
    )
    arrival_order = struct("received_at", "source_file")
    grouped = with_group_stats(
        materialize(file_fingerprints, "file-fingerprints"),
        ["records", "fingerprint"],
        arrival_order,
    )
    return grouped.where("group_size > 1").withColumn(
        "original_file", col("group_first.source_file")
    )


def find_duplicate_files(movements: DataFrame) -> DataFrame:
    """Find files that contain the same records as an earlier file, regardless of row order.

    A fast 64-bit hash identifies candidates. Only those files are reread and compared using 240 bits of SHA-256.
    """
    candidate_files = _find_digest_matches(movements, [xxhash64(*MOVEMENT_COLUMNS)])
    digest = sha2(to_json(struct(*MOVEMENT_COLUMNS)), 256)
    hashed_rows = filter_by_keys(movements, candidate_files, "source_file").withColumn(
        "digest", digest
    )
    digest_chunks = [
        conv(substring("digest", start, 15), 16, 10) for start in (1, 16, 31, 46)
    ]
    duplicates = _find_digest_matches(hashed_rows, digest_chunks).where(
        "source_file != original_file"
    )
    return duplicates.select("source_file", "original_file", "records")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employment files redelivered under a different path, which the ledger would double-count."""
    return find_duplicate_files(read_movements(spark, data_dir))
