"""The signed ledger: on-time, late and cancelled movements in one table.

Records are anonymous, so a cancellation cannot delete its original. It is kept as an offsetting entry with
the opposite sign, so summing the signs gives the correct net balance without a join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from mirante.functions.codes import pad_code
from mirante.functions.months import period_start
from mirante.functions.numbers import parse_decimal_comma, parse_money, to_number
from mirante.functions.text import base_name
from mirante.operators.tasks import observe_row_count, with_column_no_pushdown
from mirante.plans.employment.codebooks import (
    ACCENTED_HEADINGS,
    CANCELLED,
    FEEDS,
    HOME_STATE,
)
from mirante.sinks.publish import (
    DEFAULT_RUN_DATE,
    resolve_output_root,
    write_dated_snapshot,
    write_rejection_report,
    sink_table,
)
from mirante.sources.tables import MOVEMENT_COLUMNS, MOVEMENT_SCHEMA, read_table

ROW_ID = ("source_file", "line_no")
LEDGER_COLUMNS = (*ROW_ID, *MOVEMENT_COLUMNS, "tipo")
LEDGER_SCHEMA = f"source_file string, line_no bigint, {MOVEMENT_SCHEMA}, tipo string"

SOURCE_HEADINGS = {name: ACCENTED_HEADINGS.get(name, name) for name in MOVEMENT_COLUMNS}
LEDGER_HEADINGS = {**SOURCE_HEADINGS, "tipo": "Tipo"}

_HAS_FEED_SQL = f"tipo IN {FEEDS}"


def _extract_feed_tokens(path_col: str) -> Column:
    """Return the feed tokens in a file's base name, joined by "+". Directory names are ignored."""
    file_name = base_name(path_col)
    return concat_ws("+", *(when(file_name.contains(feed), feed) for feed in FEEDS))


def _is_text_file(path_col: str) -> Column:
    return col(path_col).endswith(".txt")


def has_feed_token(path_col: str) -> Column:
    return _is_text_file(path_col) & (_extract_feed_tokens(path_col) != "")


def check_file_name(path_col: str) -> Column:
    """Null unless a file names several feeds, so that its rows have no certain sign."""
    return when(
        _is_text_file(path_col) & _extract_feed_tokens(path_col).contains("+"),
        "names several feeds",
    )


def _with_feed_tokens(df: DataFrame, path_col: str) -> DataFrame:
    return with_column_no_pushdown(
        df.where(_is_text_file(path_col)), "tipo", _extract_feed_tokens(path_col)
    )


def tag_feeds(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Keep the rows whose file belongs to exactly one feed, and add that feed as ``tipo``."""
    return _with_feed_tokens(df, path_col).where(_HAS_FEED_SQL)


def reverse_cancellation_signs(tagged: DataFrame) -> DataFrame:
    """Negate the sign of cancellations. A cancellation whose sign is not 1 or -1 gets null."""
    sign = expr(f"""
        CASE WHEN tipo != '{CANCELLED}' THEN saldomovimentacao
             WHEN saldomovimentacao IN (1, -1) THEN -saldomovimentacao END
    """)
    return tagged.withColumn("saldomovimentacao", sign)


def is_in_state(state: int | None) -> Column:
    """Return a predicate matching movements in ``state``, or all movements if it is None."""
    return lit(True) if state is None else col("uf") == state


def build_signed_ledger(movements: DataFrame, state: int | None = None) -> DataFrame:
    """Build the ledger, optionally filtered by state. Needs no shuffle and supports streaming DataFrames."""
    return reverse_cancellation_signs(tag_feeds(movements.where(is_in_state(state))))


def record_fingerprint() -> dict[str, Column]:
    """Return two named 64-bit hashes of the 22 source columns, which together fingerprint the record.

    ``xxhash64`` skips nulls, so a bitmask of the null columns is included in the hash input.
    """
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << index}, 0)"
        for index, name in enumerate(MOVEMENT_COLUMNS)
    )
    return {
        f"hash_{seed}": expr(
            f"xxhash64({seed}, {null_mask}, {', '.join(MOVEMENT_COLUMNS)})"
        )
        for seed in (1, 2)
    }


def read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_movements")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_signed_ledger(read_movements(spark, data_dir))


def publish_ledger(ledger: DataFrame, root: str, run_date: date) -> None:
    write_dated_snapshot(
        ledger, [f"{root}/employment_ledger"], run_date, headings=LEDGER_HEADINGS
    )


def employment_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    state: int | None = None,
) -> DataFrame:
    """Publish the signed ledger snapshot for ``run_date``, and report files whose names match several feeds.

    Rows from these ambiguous files are counted during the snapshot write. The file name column is rescanned only if
    that count is nonzero, so clean input needs a single scan.
    """
    movements = read_movements(spark, data_dir).where(is_in_state(state))
    root = resolve_output_root(spark, output_dir)
    observed, get_ambiguous_count = observe_row_count(
        _with_feed_tokens(movements, "source_file"), col("tipo").contains("+")
    )
    publish_ledger(
        reverse_cancellation_signs(observed.where(_HAS_FEED_SQL)), root, run_date
    )

    files = (
        movements.where(lit(get_ambiguous_count() > 0))
        .select(col("source_file").alias("file_path"))
        .distinct()
    )
    checked_files = with_column_no_pushdown(
        files, "problem", check_file_name("file_path")
    )
    write_rejection_report(checked_files, ["file_path"], root, "employment_ledger")
    return build_signed_ledger(movements).select(*LEDGER_COLUMNS)


def employment_state_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: int = HOME_STATE,
) -> DataFrame:
    """Write one state's ledger for analysts as Parquet partitioned by month, with typed date and numeric columns."""
    typed = build_signed_ledger(read_movements(spark, data_dir), state).select(
        *ROW_ID,
        "tipo",
        period_start(col("competenciamov")).alias("data"),
        "municipio",
        pad_code("subclasse").alias("subclasse"),
        "saldomovimentacao",
        to_number("idade").alias("idade"),
        parse_decimal_comma("horascontratuais").alias("horascontratuais"),
        parse_money("salario").alias("salario"),
    )
    return sink_table(
        typed,
        f"{resolve_output_root(spark, output_dir)}/employment_state_extract/state_{state}",
        "data",
    )
