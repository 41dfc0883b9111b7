"""Incrementally maintained activity revenue, where a resent workbook fully replaces its previous version."""

from pyspark.sql import DataFrame, SparkSession

from mirante.functions.numbers import MONEY_TYPE
from mirante.plans.revenue import sheets
from mirante.sinks.stored import MergedTable
from mirante.sources.tables import read_table
from mirante.workspace import materialize


class CurrentRevenue:
    """Table of the activity lines from the latest version of each workbook.

    Each workbook also has one metadata row with a null ``row_no``. It records the version, even for a workbook
    with no lines, and is replaced in the same write as the lines.
    """

    SCHEMA = (
        f"workbook_id bigint, row_no bigint, file_name string, periodo string, subclasse string, valor_total {MONEY_TYPE}, "
        "qtd_contribuintes bigint, atividade string, received_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, path: str, outline_df: DataFrame):
        self._table = MergedTable(spark, path, self.SCHEMA, ["file_name"])
        self._sections = materialize(
            sheets.get_activity_sections(outline_df), "sections"
        )

    def replace(self, batch: int, rows_df: DataFrame) -> None:
        """Upsert a batch of complete workbooks, ignoring any that are not newer than the stored version."""
        if self._table.has_batch(batch):
            return
        version_key = ["file_name", "received_at", "workbook_id"]
        stored_versions_df = (
            self._table.read().where("row_no IS NULL").select(*version_key)
        )
        latest_versions_df = sheets.get_latest_versions(
            stored_versions_df.union(rows_df.select(*version_key))
        )
        new_versions_df = materialize(
            latest_versions_df.join(stored_versions_df, version_key, "anti"),
            "newer-workbooks",
        )
        lines_df = sheets.join_workbooks(
            sheets.activity_revenue(rows_df, self._sections), new_versions_df
        )
        self._table.upsert(
            batch, lines_df.unionByName(new_versions_df, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        return self._table.read().dropna(subset="row_no").drop("received_at")


def revenue_resend_replace(
    spark: SparkSession, data_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Upsert one batch of workbooks into the activity revenue table."""
    table = CurrentRevenue(
        spark,
        f"{output_dir}/current_revenue",
        read_table(spark, data_dir, "activity_outline"),
    )
    table.replace(batch, sheets.read_sheet_rows(spark, data_dir))
    return table.read()
