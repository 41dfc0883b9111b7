"""Match each cancellation to the original record it retracts.

There is no worker ID, so the only join key is the 22 columns a cancellation repeats from its original. Among
identical records, the nth cancellation matches the nth reported movement, both in arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, xxhash64

from mirante.operators.lookups import lookup
from mirante.operators.ordered import get_block_id, add_row_number
from mirante.plans.employment.ledger import (
    LEDGER_COLUMNS,
    ROW_ID,
    read_movements,
    tag_feeds,
)
from mirante.plans.employment.measures import is_cancellation, reported
from mirante.sinks.publish import resolve_output_root, sink_table
from mirante.sources.tables import MOVEMENT_COLUMNS
from mirante.workspace import materialize

ARRIVAL_ORDER = ("received_at", *ROW_ID)


def pair_cancellations(tagged: DataFrame) -> DataFrame:
    """Return one row per cancellation with the file and line of its original, or nulls if it is unmatched."""
    # Prefilter by hash to drop most of the ledger before sorting. The final match compares the actual columns.
    match_keys = ["hash", *MOVEMENT_COLUMNS]
    hashed = tagged.withColumns(
        {"hash": xxhash64(*MOVEMENT_COLUMNS), "cancels": is_cancellation()}
    )
    cancelled_hashes = materialize(
        hashed.where("cancels").select("hash").distinct(), "cancelled-hashes"
    )
    candidates = lookup(hashed, cancelled_hashes, "hash", "semi").select(
        *match_keys, "cancels", *ARRIVAL_ORDER
    )

    block = struct("received_at", "source_file", get_block_id("line_no"))
    ranked = add_row_number(
        materialize(candidates, "contested"),
        [*match_keys, "cancels"],
        ARRIVAL_ORDER,
        block,
        into="turn",
    )
    pairs = ranked.groupBy(*match_keys, "turn").agg(
        expr("max(source_file) FILTER (WHERE cancels) AS source_file"),
        expr("max(line_no) FILTER (WHERE cancels) AS line_no"),
        expr("max(source_file) FILTER (WHERE NOT cancels) AS original_file"),
        expr("max(line_no) FILTER (WHERE NOT cancels) AS original_line"),
    )
    return pairs.dropna(subset="line_no").select(
        *ROW_ID, "competenciamov", "original_file", "original_line"
    )


def movements_in_force(tagged: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the on-time and late movements that have not been cancelled."""
    cancelled_row_ids = pairs.selectExpr(
        "original_file AS source_file", "original_line AS line_no"
    )
    return lookup(reported(tagged), cancelled_row_ids, list(ROW_ID), "anti").select(
        *LEDGER_COLUMNS
    )


def cancellation_pairing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match cancellations to their originals, write the uncancelled movements, and return the pairs."""
    tagged = tag_feeds(read_movements(spark, data_dir))
    pairs = materialize(pair_cancellations(tagged), "cancellation-pairs")
    sink_table(
        movements_in_force(tagged, pairs),
        f"{resolve_output_root(spark, output_dir)}/movements_in_force",
    )
    return pairs
