"""Checksum verification and repair for the copies of a completed output folder.

Each folder contains a checksum manifest (``seal``), a table with the digest of each of its files. The digests of the
manifest's own few files (``imprint``) are therefore enough to verify any number of data files. Files are hashed in
blocks, each by a task that reads only its byte range, and a file's digest is the SHA-256 of its block digests.
"""

import posixpath
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from hashlib import sha256
from typing import BinaryIO
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from mirante import folders
from mirante.operators.tasks import repartition_for_compute, register_pickle_by_value
from mirante.sinks.mirrors import copy_if_absent, lasting_files
from mirante.sinks.publish import write_table
from mirante.sources.storage import open_file_system
from mirante.sources.tree import FileTree
from mirante.sources.unpacking import unpack
from mirante.workspace import materialize

CHECKSUM_MANIFEST = "seal"

# Part of the storage format: changing it invalidates the existing checksums of multi-block files.
DIGEST_BLOCK_BYTES = 32 * 2**20

ManifestDigests = dict[str, str]


class UnrecoverableFileError(Exception):
    def __init__(self, file_path: str):
        super().__init__(f"No copy has a sound {file_path}.")


def _hash_block(size: int, stream: BinaryIO, start: int) -> Iterator[dict]:
    stream.seek(start)
    yield {"digest": sha256(stream.read(size)).hexdigest()}


def file_digests(tree: FileTree) -> DataFrame:
    """Return the ``file_path``, ``size`` and ``digest`` of each output file."""
    register_pickle_by_value(__package__)
    block_offsets = expr(
        f"explode(sequence(0, greatest(size - 1, 0), {DIGEST_BLOCK_BYTES}))"
    )
    blocks = lasting_files(tree).withColumn("start", block_offsets)
    block_digests = tree.read(
        blocks, partial(_hash_block, DIGEST_BLOCK_BYTES), "digest string", "start"
    )
    digest = expr(
        "sha2(array_join(sort_array(collect_list((start, digest))).digest, ''), 256) AS digest"
    )
    return block_digests.groupBy("file_path", "size").agg(digest)


def seal(spark: SparkSession, folder: str, drafts: str) -> ManifestDigests:
    """Write a folder's checksum manifest unless it already exists, and return the digests of the manifest's files.

    The manifest is staged under ``drafts``, elsewhere on the same file system, so a failure leaves no partial files
    in the folder.
    """
    if not folders.exists(spark, f"{folder}/{CHECKSUM_MANIFEST}"):
        staging_path = folders.create_folder(spark, drafts, "_draft", temporary=False)
        write_table(
            file_digests(FileTree(spark, folder, "")).hint("rebalance"), staging_path
        )
        folders.move(spark, staging_path, f"{folder}/{CHECKSUM_MANIFEST}")
    return dict(
        file_digests(FileTree(spark, folder, CHECKSUM_MANIFEST)).drop("size").collect()
    )


def _read_expected_digests(actual_df: DataFrame, imprint: ManifestDigests) -> DataFrame:
    """Return each file's expected digest as ``sealed``, reading each manifest part from a copy where it is intact."""
    spark = actual_df.sparkSession
    manifest_digests_df = spark.range(1).select(
        explode(map_from_arrays(lit(list(imprint)), lit(list(imprint.values()))))
    )
    verified_df = actual_df.join(
        manifest_digests_df.toDF("file_path", "digest"), ["file_path", "digest"]
    )
    copy_by_path = dict(verified_df.groupBy("file_path").agg(F.min("copy")).collect())
    part_files = [path for path in imprint if path.endswith(".parquet")]
    if unrecoverable := [path for path in part_files if path not in copy_by_path]:
        raise UnrecoverableFileError(unrecoverable[0])
    manifest_df = spark.read.schema("file_path string, digest string").parquet(
        *(f"{copy_by_path[p]}/{p}" for p in part_files)
    )
    return manifest_df.union(manifest_digests_df).toDF("file_path", "sealed")


def read_checksum_manifest(
    spark: SparkSession, folder: str, imprint: ManifestDigests
) -> DataFrame:
    """Return each ``file_path`` with its expected digest as ``sealed``. Only the manifest itself is verified."""
    return _read_expected_digests(
        file_digests(FileTree(spark, folder, CHECKSUM_MANIFEST)).withColumn(
            "copy", lit(folder)
        ),
        imprint,
    )


def inspect_copies(
    spark: SparkSession, copies: Sequence[str], imprint: ManifestDigests
) -> DataFrame:
    """Verify copies against the checksum manifest, returning ``size`` and ``state`` per ``copy`` and ``file_path``.

    The state is "sound", "damaged", "missing", or "stray" (not in the manifest). A copy may be missing entirely.
    """
    existing_copies = [copy for copy in copies if folders.exists(spark, copy)]
    if not existing_copies:
        raise FileNotFoundError(f"None of {', '.join(copies)} exists.")
    digest_dfs = (
        file_digests(FileTree(spark, copy, "")).withColumn("copy", lit(copy))
        for copy in existing_copies
    )
    actual_df = materialize(reduce(DataFrame.union, digest_dfs), "file-digests")
    expected_df = _read_expected_digests(actual_df, imprint).withColumn(
        "copy", explode(lit(list(copies)))
    )
    state = (
        when(isnull("sealed"), "stray")
        .when(isnull("digest"), "missing")
        .when(col("digest") != col("sealed"), "damaged")
        .otherwise("sound")
    )
    return actual_df.join(expected_df, ["copy", "file_path"], "full").select(
        "copy", "file_path", "size", state.alias("state")
    )


def _repair_file(fault: dict) -> Iterator[dict]:
    """Restore or quarantine one file. Safe to retry after executor loss, which only quarantines one extra file."""
    if fault["state"] != "stray" and fault["donor"] is None:
        yield {"outcome": "lost"}
        return
    (fs, folder), path = open_file_system(fault["copy"]), fault["file_path"]
    if fs.get_file_info(f"{folder}/{path}").is_file:
        fs.create_dir(
            posixpath.dirname(
                quarantine_path := f"{folder}/_replaced/{uuid4().hex}/{path}"
            )
        )
        fs.move(f"{folder}/{path}", quarantine_path)
    if fault["donor"]:
        copy_if_absent(fault["donor"], fault["copy"], path)
    yield {"outcome": "restored" if fault["donor"] else "set_aside"}


def repair_copies(
    spark: SparkSession, copies: Sequence[str], imprint: ManifestDigests
) -> DataFrame:
    """Repair the copies from each other, and return the faults found by ``inspect_copies`` with their ``outcome``.

    A file is "restored" from any copy where it is intact, so no single copy has to be complete. If there is none, it
    is "lost" and left unchanged. An unexpected file is quarantined ("set_aside"). Nothing is deleted: unexpected and
    replaced corrupt files are moved to ``_replaced`` within their copy.
    """
    source_copy = F.min(when(col("state") == "sound", col("copy"))).over(
        Window.partitionBy("file_path")
    )
    faults_df = (
        inspect_copies(spark, copies, imprint)
        .withColumn("donor", source_copy)
        .where("state != 'sound'")
    )
    requests_df = (
        repartition_for_compute(faults_df, "copy", "file_path")
        .withColumn("fault", struct("*"))
        .drop("donor")
    )
    return materialize(
        unpack(requests_df, _repair_file, "outcome string", "fault"), "repairs"
    )
