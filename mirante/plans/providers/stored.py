"""Incrementally maintained provider tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mirante.operators.history import observations_to_spans, collapse_spans
from mirante.operators.lookups import join_null_safe
from mirante.operators.ordered import keep_last
from mirante.operators.tasks import run_concurrently
from mirante.plans.providers.registry import read_providers
from mirante.sinks.publish import resolve_output_root
from mirante.sinks.stored import AppendTable, MergedTable
from mirante.workspace import materialize, release_materialized

TRACKED_COLUMNS = ("member_name", "situacao_cadastral", "municipio")
_TRACKED_SCHEMA = ", ".join(f"{name} string" for name in TRACKED_COLUMNS)


class CurrentProviders:
    """Table of the latest record for each provider. Upserts are idempotent and accept out-of-order batches."""

    def __init__(self, spark: SparkSession, path: str):
        record_schema = f"row_id bigint, edition date, {_TRACKED_SCHEMA}"
        schema = f"certificado bigint, {record_schema}, first_edition date"
        self._table = MergedTable(spark, f"{path}/entries", schema, ["certificado"])
        self.quarantine = AppendTable(
            spark, f"{path}/without_certificate", record_schema
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return keep_last(
            df,
            ["certificado"],
            ["edition", "row_id"],
            first_edition=F.min("first_edition"),
        )

    def upsert(self, batch: int, providers_df: DataFrame) -> None:
        batch_df = providers_df.select(
            "certificado",
            "row_id",
            "edition",
            *TRACKED_COLUMNS,
            col("edition").alias("first_edition"),
        )
        run_concurrently(
            providers_df.sparkSession,
            lambda: self.quarantine.append(
                batch, batch_df.where("certificado IS NULL")
            ),
            lambda: self._table.merge(
                batch, self._latest(batch_df.dropna(subset="certificado")), self._latest
            ),
        )

    def read(self) -> DataFrame:
        """Return the records, deriving ``listed`` at read time so a new edition need not rewrite delisted providers."""
        records_df = self._table.read()
        latest_edition_df = (
            records_df.select("edition")
            .union(self.quarantine.read().select("edition"))
            .agg(F.max("edition"))
        )
        return records_df.withColumn(
            "listed", col("edition") == latest_edition_df.scalar()
        )


class ProviderHistory:
    """SCD Type 2 history of each provider's category, status and municipality, with validity ranges by edition.

    A late-arriving row can split a version or merge two, so every observation is also stored, and the versions
    of the providers in a batch are rebuilt from those observations.
    """

    SCHEMA = f"certificado bigint, version int, {_TRACKED_SCHEMA}, valid_from date, valid_to date, last_seen date"
    APPEARANCE = f"certificado bigint, edition date, row_id bigint, {_TRACKED_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str):
        self._versions = MergedTable(
            spark, f"{path}/history", self.SCHEMA, ["certificado"]
        )
        self._appearances = MergedTable(
            spark, f"{path}/appearances", self.APPEARANCE, ["certificado", "edition"]
        )

    def extend(self, providers_df: DataFrame) -> None:
        """Merge rows from any edition into the history. Known rows are ignored, so a batch can safely be replayed.

        Observations are written last, so a retry after a failure between the two writes still sees the rows as new.
        """
        keys = ["certificado", "edition"]
        existing_df = self._appearances.read()
        incoming_df = keep_last(
            providers_df.dropna(subset="certificado").select(*existing_df.columns),
            keys,
            ["row_id"],
        )
        matched_df = existing_df.join(incoming_df, keys, "semi").withColumn(
            "is_new", lit(False)
        )
        deduplicated_df = keep_last(
            matched_df.unionByName(incoming_df.withColumn("is_new", lit(True))),
            keys,
            ["row_id", "is_new"],
        )
        changes_df = materialize(
            join_null_safe(
                deduplicated_df.drop("is_new"), existing_df, existing_df.columns, "anti"
            ),
            "appearances",
        )
        if not changes_df.isEmpty():
            unchanged_df = existing_df.join(changes_df, "certificado", "semi").join(
                changes_df, keys, "anti"
            )
            spans_df = observations_to_spans(
                unchanged_df.unionByName(changes_df),
                "certificado",
                TRACKED_COLUMNS,
                "edition",
            )
            self._versions.upsert(
                batch_id := uuid4().hex,
                collapse_spans(spans_df, "certificado", TRACKED_COLUMNS),
            )
            self._appearances.upsert(batch_id, changes_df)
        release_materialized(changes_df)

    def read(self) -> DataFrame:
        return self._versions.read()


def provider_current_upsert(
    spark: SparkSession, data_dir: str, output_dir: str, batch: int
) -> DataFrame:
    """Upsert one batch of registry rows into the current providers table."""
    table = CurrentProviders(spark, f"{output_dir}/current_providers")
    table.upsert(batch, read_providers(spark, data_dir))
    return table.read()


def provider_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the provider history with earlier editions, then load the latest edition."""
    providers_df = read_providers(spark, data_dir)
    history = ProviderHistory(
        spark, f"{resolve_output_root(spark, output_dir)}/provider_history"
    )
    if latest_edition := providers_df.agg(F.max("edition")).first()[0]:
        history.extend(providers_df.where(col("edition") < latest_edition))
        history.extend(providers_df.where(col("edition") == latest_edition))
    return history.read()
