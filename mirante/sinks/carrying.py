"""Build a table in a new release from an earlier release's part files, to avoid recomputing their rows.

Part files are copied rather than referenced, so each release is self-contained and can be mirrored, repaired or
pruned independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from mirante import folders
from mirante.sinks.mirrors import mirror
from mirante.sinks.publish import save_write_metadata, read_write_metadata
from mirante.sinks.releases import Release
from mirante.sinks.seals import (
    UnrecoverableFileError,
    file_digests,
    read_checksum_manifest,
)
from mirante.sinks.swaps import replacing
from mirante.sources.tree import FileTree

_PARTS, _RECEIPT = "part-", "_RECEIPT"


class ReleaseTableCopier:
    """Copies tables from a release. Raises ``UnrecoverableFileError`` if its checksum manifest or a table is corrupt."""

    def __init__(self, spark: SparkSession, source_release: Release):
        self._spark, self._earlier = spark, source_release
        self._sealed = read_checksum_manifest(
            spark, source_release.folder, source_release.imprint
        )

    def carry(self, table: str, root: str, additions: str | None = None) -> None:
        """Publish ``root/table`` from the source release's part files, plus those in ``additions/table``.

        Checksums are verified on the copies, so a single read detects both source corruption and copy errors, and
        neither is recorded as valid in the new release's manifest.
        """
        spark = self._spark
        source = self._earlier.path(table)
        if not folders.exists(spark, source):
            raise UnrecoverableFileError(table)
        with replacing(spark, f"{root}/{table}") as (staging_dir,):
            mirror(spark, source, [staging_dir], f"{_PARTS}*")
            copied_digests = file_digests(FileTree(spark, staging_dir, ""))
            self._verify(
                table,
                copied_digests.union(
                    file_digests(FileTree(spark, source, "", _RECEIPT))
                ),
            )
            metadata = read_write_metadata(spark, source)
            if (
                additions
                and (
                    additions_metadata := read_write_metadata(
                        spark, f"{additions}/{table}"
                    )
                ).records
            ):
                if list(additions_metadata.headings.items()) != list(
                    metadata.headings.items()
                ):
                    raise ValueError(
                        f"The additions to {table} have other columns than the table."
                    )
                mirror(spark, f"{additions}/{table}", [staging_dir], f"{_PARTS}*")
                metadata = metadata._replace(
                    records=metadata.records + additions_metadata.records
                )
            save_write_metadata(spark, staging_dir, metadata)
            folders.create_text_file(spark, f"{staging_dir}/_SUCCESS")

    def _verify(self, table: str, actual: DataFrame) -> None:
        path = col("file_path")
        expected = self._sealed.where(
            path.startswith(f"{table}/{_PARTS}") | (path == f"{table}/{_RECEIPT}")
        )
        joined = actual.withColumn("file_path", concat(lit(f"{table}/"), path)).join(
            expected, "file_path", "full"
        )
        if mismatch := joined.where("NOT digest <=> sealed").first():
            raise UnrecoverableFileError(mismatch.file_path)
