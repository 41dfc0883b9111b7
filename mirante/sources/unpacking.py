"""Apply a lightweight Python decoder to many files inside Spark tasks."""

import csv
import zlib
from collections.abc import Callable, Iterable, Iterator
from lzma import LZMAError
from xml.etree.ElementTree import ParseError
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from mirante.operators.tasks import register_pickle_by_value

# Exceptions the standard library raises for corrupt ZIP, XML or delimited content.
_FORMAT_ERRORS = (BadZipFile, zlib.error, LZMAError, ParseError, ExpatError, csv.Error)
CORRUPTION_ERRORS = (
    *_FORMAT_ERRORS,
    EOFError,
    LookupError,
    ValueError,
    RuntimeError,
    OSError,
)

BATCH_ROWS = 10_000
BATCH_BYTES = 8 * 2**20
ESTIMATED_ITEM_BYTES = 128

Decoder = Callable[..., Iterable[dict]]


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def capture_decode_errors(decoder: Decoder) -> Decoder:
    """Wrap a decoder so that corrupt content yields a final record with a ``problem`` instead of raising."""

    def safe_decode(*args: object) -> Iterator[dict]:
        try:
            yield from decoder(*args)
        except CORRUPTION_ERRORS as error:
            yield {"problem": format_error(error)}

    return safe_decode


def _estimate_record_bytes(record: dict) -> int:
    """Estimate a record's size from the length of its binary values plus a fixed size per list item."""
    return sum(
        (
            _estimate_record_bytes(value)
            if type(value) is dict
            else (
                len(value)
                if type(value) is bytes
                else ESTIMATED_ITEM_BYTES * len(value)
            )
        )
        for value in record.values()
        if type(value) in (dict, bytes, list)
    )


def _decode_batches(
    files: pa.RecordBatch, source: str, decoder: Decoder, fields: pa.StructType
) -> Iterator[pa.RecordBatch]:
    passthrough = files.drop_columns(source)

    def build_batch(row_indices: list[int], records: list[dict]) -> pa.RecordBatch:
        columns = [
            column.take(row_indices) for column in passthrough.columns
        ] + pa.array(records, fields).flatten()
        return pa.RecordBatch.from_arrays(
            columns, passthrough.schema.names + fields.names
        )

    row_indices, records, buffered_bytes = [], [], 0
    for row_index, value in enumerate(files[source]):
        for record in decoder(value.as_py()):
            row_indices.append(row_index)
            records.append(record)
            buffered_bytes += _estimate_record_bytes(record)
            if len(records) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
                yield build_batch(row_indices, records)
                row_indices, records, buffered_bytes = [], [], 0
    if records:
        yield build_batch(row_indices, records)


def unpack(
    files: DataFrame, decoder: Decoder, schema: str, source: str = "content"
) -> DataFrame:
    """Apply ``decoder`` to the ``source`` column, replacing it with one row per decoded record.

    The other columns are passed through to every record. Tasks emit results in batches of bounded size.
    """
    register_pickle_by_value(__package__)
    record_schema = StructType.fromDDL(schema)
    fields = to_arrow_type(record_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_batches(batch, source, decoder, fields)

    return files.mapInArrow(
        decode_partition,
        StructType(files.drop(source).schema.fields + record_schema.fields),
    )
