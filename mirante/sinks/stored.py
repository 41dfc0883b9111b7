"""Parquet tables with exactly-once batch writes. Assumes a single writer per table.

Batches become visible atomically, so a job that is interrupted at any point can safely be rerun.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from mirante import folders
from mirante.operators.lookups import join_null_safe
from mirante.workspace import persisted

BatchId = int | str

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: str, **options: str
) -> DataFrame:
    if paths:
        return spark.read.schema(schema).options(**options).parquet(*paths)
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


class AppendTable:
    """A table partitioned by batch. Rewriting a batch overwrites only its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def has_batch(self, batch_id: BatchId) -> bool:
        return folders.exists(self._spark, f"{self._path}/batch={batch_id}/_SUCCESS")

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches."""
        batch_ids = (
            name.removeprefix("batch=")
            for name in folders.list_folder(self._spark, self._path)
        )
        return [batch_id for batch_id in batch_ids if self.has_batch(batch_id)]

    def write(self, batch_id: BatchId, rows: DataFrame) -> None:
        writer = rows.to(StructType.fromDDL(self._schema)).write.option(
            _MARK_SUCCESS_KEY, True
        )
        writer.mode("overwrite").parquet(f"{self._path}/batch={batch_id}")

    def append(self, batch_id: BatchId, rows: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has_batch(batch_id):
            self.write(batch_id, rows)

    def read(self, batches: Sequence[BatchId] | None = None) -> DataFrame:
        """Read the given batches, or all committed ones, with the batch ID in a string column ``batch``."""
        paths = [
            f"{self._path}/batch={batch_id}"
            for batch_id in (self.batches() if batches is None else batches)
        ]
        return _read_parquet(
            self._spark, paths, f"{self._schema}, batch string", basePath=self._path
        )


class MergedTable:
    """A keyed, copy-on-write table that adds upsert support to plain Parquet.

    A merge rewrites only the files containing a key from the batch. It commits by creating a version file that lists
    the table's data files and the batches merged so far. Replaced files are retained for one more version for active
    readers, then deleted if this run wrote them; ``unused_files`` lists those from earlier runs for cleanup.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys

    def _latest(self) -> dict:
        versions = folders.list_folder(self._spark, f"{self._path}/versions")
        if not versions:
            return {"number": 0, "batches": [], "files": []}
        return json.loads(
            folders.read_text(self._spark, f"{self._path}/versions/{versions[-1]}")
        )

    def _read(self, files: Sequence[str]) -> DataFrame:
        return _read_parquet(
            self._spark, [f"{self._path}/data/{file}" for file in files], self._schema
        )

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in folders.list_folder(self._spark, f"{self._path}/data/{folder}")
        ]

    def _files_with_keys(self, files: list[str], changes_df: DataFrame) -> list[str]:
        if not files:
            return []
        relative_path = substring_index("_metadata.file_path", "/", -2)
        file_keys_df = self._read(files).select(
            *self._keys, relative_path.alias("_file")
        )
        matched_df = join_null_safe(
            file_keys_df.distinct(),
            changes_df.select(*self._keys).distinct(),
            self._keys,
            "semi",
        )
        return [row["_file"] for row in matched_df.select("_file").distinct().collect()]

    def has_batch(self, batch_id: BatchId) -> bool:
        return str(batch_id) in self._latest()["batches"]

    def read(self) -> DataFrame:
        return self._read(self._latest()["files"])

    def merge(
        self,
        batch_id: BatchId,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge ``changes_df`` into the table, unless this batch is already committed.

        ``combine`` receives the union of existing rows and changes, and returns the rows to store for their keys.
        """
        self._rewrite(
            batch_id,
            changes_df,
            lambda existing_df, incoming_df: combine(
                existing_df.unionByName(incoming_df)
            ),
        )

    def upsert(self, batch_id: BatchId, changes_df: DataFrame) -> None:
        """Replace rows whose key is in ``changes_df`` and insert rows with new keys. Idempotent per batch."""

        def replace_matching_rows(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            unchanged_df = join_null_safe(
                existing_df,
                incoming_df.select(*self._keys).distinct(),
                self._keys,
                "anti",
            )
            return unchanged_df.unionByName(incoming_df).hint("rebalance", *self._keys)

        self._rewrite(batch_id, changes_df, replace_matching_rows)

    def _rewrite(
        self,
        batch_id: BatchId,
        changes_df: DataFrame,
        apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        latest = self._latest()
        if str(batch_id) in latest["batches"]:
            return
        version_number = latest["number"] + 1
        schema = StructType.fromDDL(self._schema)
        folder = folders.create_folder(
            self._spark, f"{self._path}/data", str(version_number), temporary=False
        )
        with persisted(changes_df.to(schema)) as incoming_df:
            touched_files = self._files_with_keys(latest["files"], incoming_df)
            apply_changes(self._read(touched_files), incoming_df).to(schema).write.mode(
                "append"
            ).parquet(folder)
        files = sorted(set(latest["files"]) - set(touched_files)) + self._files_in(
            folder.rpartition("/")[2]
        )
        version = {
            "number": version_number,
            "batches": [*latest["batches"], str(batch_id)],
            "files": files,
            "replaced": touched_files,
        }
        folders.create_text_file(
            self._spark,
            f"{self._path}/versions/{version_number:010d}.json",
            json.dumps(version),
        )
        for file in latest.get("replaced", []):
            folders.remove_if_owned(self._spark, f"{self._path}/data/{file}")

    def unused_files(self) -> list[str]:
        """Return the paths of data files that the latest version does not reference."""
        active_files = set(self._latest()["files"])
        listings = (
            self._files_in(folder)
            for folder in folders.list_folder(self._spark, f"{self._path}/data")
        )
        return [
            f"{self._path}/data/{file}"
            for files in listings
            for file in files
            if file not in active_files
        ]
