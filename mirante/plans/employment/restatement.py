"""Restates historical job balances by tourism region and sector using the current code list versions."""

from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by

from mirante.functions.codes import pad_code
from mirante.operators.history import join_versions_as_of
from mirante.operators.lookups import lookup
from mirante.operators.tasks import run_concurrently
from mirante.plans.employment.ledger import read_movements, build_signed_ledger
from mirante.plans.employment.measures import net_balance
from mirante.plans.landing.code_lists import ListVersions
from mirante.sources.tables import read_table
from mirante.workspace import materialize


class Classification(NamedTuple):
    """A lookup that joins the ledger's ``key`` column to a code list's ``code`` column to get its ``label``."""

    list_name: str
    key: str
    code: str
    label: str


CLASSIFICATIONS = {
    "region": Classification(
        "municipalities", "municipio", "cdibge6d", "regiao_turistica"
    ),
    "sector": Classification("activity_subclasses", "subclasse", "subclasse", "setor"),
}


def _build_label_lookups(
    lists: ListVersions, arrivals: DataFrame, name: str
) -> list[tuple[DataFrame, list[str]]]:
    """Return (lookup table, join keys) pairs for the as-of and current labels.

    Entries that share a code are deduplicated by keeping the one with the lowest value in the first column.
    """
    list_name, key_col, code_col, label_col = CLASSIFICATIONS[name]
    entries = lists.entries(list_name)
    version_col = f"{name}_version"
    by_code = entries.groupBy(
        col("file_path").alias(version_col), "is_current", col(code_col).alias(key_col)
    )
    labels = materialize(
        by_code.agg(min_by(label_col, entries.columns[0]).alias("label")), "labels"
    )
    versions = lists.accepted(list_name).select(
        "received_at", col("file_path").alias(version_col)
    )
    return [
        (
            materialize(
                join_versions_as_of(arrivals, versions, "received_at", version_col),
                "in-force",
            ),
            ["received_at"],
        ),
        (
            labels.selectExpr(version_col, key_col, f"label AS {name}_then"),
            [version_col, key_col],
        ),
        (
            materialize(
                labels.where("is_current").selectExpr(key_col, f"label AS {name}_now"),
                "labels",
            ),
            [key_col],
        ),
    ]


def restate_balances(movements: DataFrame, lists: ListVersions) -> DataFrame:
    """Aggregate monthly movement counts and balances by region and sector, both as of arrival and current.

    The as-of join runs on distinct arrival timestamps rather than on every row, so the ledger only needs lookup joins.
    """
    arrivals = materialize(movements.select("received_at").distinct(), "arrivals")
    ledger = build_signed_ledger(movements).withColumn(
        "subclasse", pad_code("subclasse")
    )
    builders = (
        partial(_build_label_lookups, lists, arrivals, name) for name in CLASSIFICATIONS
    )
    for dimension, join_keys in chain(
        *run_concurrently(ledger.sparkSession, *builders)
    ):
        ledger = lookup(ledger, dimension, join_keys)
    label_cols = (
        f"{name}_{suffix}" for suffix in ("then", "now") for name in CLASSIFICATIONS
    )
    return ledger.groupBy("competenciamov", *label_cols).agg(
        count("*").alias("movements"), net_balance().alias("saldo")
    )


def code_list_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the current municipality and activity lists reassign monthly job balances across regions and sectors.

    Each movement is classified twice: by the valid versions in effect when it arrived (or the earliest ones, if it
    predates them) and by the current versions. A code missing from a version gets a null label for that version.
    """
    list_names = [
        classification.list_name for classification in CLASSIFICATIONS.values()
    ]
    lists = ListVersions(read_table(spark, data_dir, "code_list_files"), list_names)
    return restate_balances(read_movements(spark, data_dir), lists)
