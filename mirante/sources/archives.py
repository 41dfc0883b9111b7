"""Range reads of ZIP archives: one task reads the central directory, after which any task can fetch any member.

Both steps use a ``source`` column that locates the bytes: a file or inline content, plus a chain of nested ``members``
within it. Member and file sources are interchangeable, so a workbook inside an archive is opened like any other.
Nothing is extracted to disk.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, struct

from mirante.operators.lookups import lookup
from mirante.operators.tasks import repartition_for_compute
from mirante.sources.storage import open_file
from mirante.sources.tree import FileTree
from mirante.sources.unpacking import CORRUPTION_ERRORS, format_error, unpack
from mirante.workspace import materialize

SOURCE_TYPE = """struct<folder: string, path: string, content: binary,
    members: array<struct<offset: bigint, packed: bigint, size: bigint, method: int, flags: int, crc: bigint>>>"""

# Nested archives up to this size are buffered in memory. Larger ones are decompressed again on each backward seek.
BUFFERED_BYTES = 32 * 2**20

# From the ZIP specification: the local file header's signature and size, and the encryption and UTF-8 name flags.
_HEADER_MARK, _HEADER_BYTES = b"PK\3\4", 30
_ENCRYPTED_FLAG, _UTF8_NAME_FLAG = 0x1, 0x800


def list_file_sources(tree: FileTree) -> DataFrame:
    """Return ``file_path``, ``received_at`` and ``source`` for every file in a tree, without reading any file."""
    source = struct(lit(tree.root), "file_path", lit(None), array()).cast(SOURCE_TYPE)
    return tree.listing.select("file_path", "received_at", source.alias("source"))


def ensure_source_column(files: DataFrame) -> DataFrame:
    """Convert the ``content`` column to a ``source`` column, unless one already exists."""
    source = struct(lit(None), lit(None), "content", array()).cast(SOURCE_TYPE)
    return (
        files
        if "source" in files.columns
        else files.withColumn("source", source).drop("content")
    )


def _read_local_header(archive: BinaryIO, offset: int) -> bytes:
    """Read a member's local file header. Its fixed part ends with the lengths of the name and extra fields."""
    archive.seek(offset)
    header = archive.read(_HEADER_BYTES)
    if len(header) < _HEADER_BYTES or not header.startswith(_HEADER_MARK):
        raise BadZipFile("a member is not where the directory says")
    return header + archive.read(
        int.from_bytes(header[-4:-2], "little") + int.from_bytes(header[-2:], "little")
    )


def _open_member(
    archive: BinaryIO,
    offset: int,
    packed: int,
    size: int,
    method: int,
    flags: int,
    crc: int,
) -> BinaryIO:
    if flags & _ENCRYPTED_FLAG:
        raise BadZipFile("a member is encrypted")
    _read_local_header(archive, offset)
    entry = ZipInfo("member")
    entry.compress_size, entry.file_size, entry.compress_type, entry.CRC = (
        packed,
        size,
        method,
        crc,
    )
    return ZipExtFile(archive, "rb", entry)


@contextmanager
def open_source(source: dict, seeking: bool = False) -> Iterator[BinaryIO]:
    """Open a source as a binary stream. A member's CRC is verified once it has been read to the end."""
    content = source["content"]
    with (
        open_file(source["folder"], source["path"])
        if content is None
        else io.BytesIO(content)
    ) as stream:
        for member in source["members"]:
            stream = _open_member(stream, **member)
            if seeking and member["size"] <= BUFFERED_BYTES:
                stream = io.BytesIO(stream.read())
        yield stream


def build_member_source(source: dict, archive: BinaryIO, entry: ZipInfo) -> dict:
    """Build the source for a member of an open archive, inlining its compressed bytes if there is no backing file."""
    member_info = {
        "packed": entry.compress_size,
        "size": entry.file_size,
        "crc": entry.CRC,
    }
    member_info |= {
        "offset": entry.header_offset,
        "method": entry.compress_type,
        "flags": entry.flag_bits,
    }
    if max(member_info.values()) >= 2**62:
        raise BadZipFile("the directory holds an impossible size")
    if source["content"] is None:
        return source | {"members": [*source["members"], member_info]}
    member_bytes = _read_local_header(archive, entry.header_offset) + archive.read(
        entry.compress_size
    )
    return {"content": member_bytes, "members": [member_info | {"offset": 0}]}


def _decode_member_name(entry: ZipInfo) -> str:
    """Decode a name as UTF-8, falling back to CP437. Many archivers write UTF-8 names without setting the flag."""
    if entry.flag_bits & _UTF8_NAME_FLAG:
        return entry.filename
    try:
        return entry.filename.encode("cp437").decode()
    except UnicodeError:
        return entry.filename


def _read_central_directory(source: dict) -> Iterator[dict]:
    try:
        with open_source(source, seeking=True) as archive:
            file_entries = (
                entry for entry in ZipFile(archive).infolist() if not entry.is_dir()
            )
            for member_no, entry in enumerate(file_entries, start=1):
                member = {
                    "member_no": member_no,
                    "member_name": _decode_member_name(entry),
                }
                try:
                    member |= {
                        "source": build_member_source(source, archive, entry),
                        "size_bytes": entry.file_size,
                    }
                except CORRUPTION_ERRORS as error:
                    member["problem"] = format_error(error)
                yield member
    except CORRUPTION_ERRORS as error:
        yield {"member_no": 0, "problem": format_error(error)}


def list_zip_members(archives: DataFrame, suffix: str = "") -> DataFrame:
    """List each archive's files whose names end in ``suffix``: member_no, member_name, size_bytes, source, problem.

    Only the central directory is read. If that fails, the archive yields one row with ``member_no`` 0.
    """
    schema = f"member_no int, member_name string, size_bytes bigint, source {SOURCE_TYPE}, problem string"
    members = unpack(
        ensure_source_column(archives), _read_central_directory, schema, "source"
    )
    return members.where(isnull("member_name") | col("member_name").endswith(suffix))


def _fetch(member: dict, keep: bool) -> Iterator[dict]:
    result = {"problem": member["problem"]}
    try:
        if member["source"]:
            with open_source(member["source"]) as stream:
                result["content"] = stream.read() if keep else None
                while stream.read(2**20):
                    pass
    except CORRUPTION_ERRORS as error:
        result = {"problem": format_error(error)}
    yield result


def _fetch_members(members: DataFrame, keep: bool) -> DataFrame:
    requests_df = members.withColumn("_member", struct("source", "problem")).drop(
        "source", "problem"
    )
    repartitioned_df = repartition_for_compute(
        requests_df, *requests_df.drop("_member").columns
    )
    return unpack(
        repartitioned_df,
        partial(_fetch, keep=keep),
        "content binary, problem string",
        "_member",
    )


def verify_zip_members(archives: DataFrame, suffix: str = "") -> DataFrame:
    """Like ``list_zip_members``, but stream each member in full and report any corruption in ``problem``."""
    return _fetch_members(list_zip_members(archives, suffix), keep=False).drop(
        "content"
    )


def scan_zip_members(
    archives: DataFrame, suffix: str = "", all_or_nothing: bool = False
) -> DataFrame:
    """Read each archive's files whose names end in ``suffix``, one per row: member_no, member_name, content, problem.

    ``archives`` needs a ``source`` or ``content`` column, plus columns that identify each archive. An unreadable
    archive yields one row with ``member_no`` 0 and its ``problem``. A corrupt member has a ``problem`` instead of
    content. With ``all_or_nothing``, all members are verified first and a corrupt one fails its whole archive.
    """
    members = list_zip_members(archives, suffix).drop("size_bytes")
    archive_keys = archives.drop("source", "content").columns
    if not all_or_nothing:
        return _fetch_members(members, keep=True)
    errors_by_archive = (
        verify_zip_members(archives).dropna(subset="problem").groupBy(*archive_keys)
    )
    failed_df = materialize(
        errors_by_archive.agg(
            lit(0).alias("member_no"), F.min("problem").alias("problem")
        ),
        "failed-archives",
    )
    valid_df = _fetch_members(
        lookup(members, failed_df.select(*archive_keys), archive_keys, "anti"),
        keep=True,
    )
    return valid_df.unionByName(failed_df, allowMissingColumns=True)
