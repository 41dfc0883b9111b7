"""Executor-side text batches, stored in one contiguous buffer for vectorized processing with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from mirante.llm.arrays import counts_to_offsets, find_segment_indices, span_hashes
from mirante.operators.tasks import register_pickle_by_value

# Intermediate arrays take tens of bytes per byte of text, so tasks process their texts in slices of this size.
SLICE_BYTES = 2**19


class TextBatch(NamedTuple):
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers)

    def to_list(self) -> list[bytes]:
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()


def iter_text_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield consecutive row ranges of a string column with their texts, up to ``max_bytes`` at a time.

    A longer text is yielded whole in its own slice. Nulls are treated as empty strings.
    """
    column = column.cast(pa.large_binary())
    column = column.fill_null(b"") if column.null_count else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    start = 0
    while start < len(column):
        end = max(
            start + 1, int(find_segment_indices(offsets, offsets[start] + max_bytes))
        )
        content = bytes(memoryview(data or b"")[offsets[start] : offsets[end]])
        yield slice(start, end), TextBatch(
            content, offsets[start : end + 1] - offsets[start]
        )
        start = end


def map_text_column(
    text: Column,
    func: Callable[[TextBatch], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of the ``text`` column as an Arrow UDF. It must return one value per text."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays(
                [func(texts) for _, texts in iter_text_slices(column, max_bytes)]
            )

    register_pickle_by_value(__package__)
    # Mark the UDF as nondeterministic, or Spark would re-evaluate it for each filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(text.cast("string"))


def broadcast_cached[Value](spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size. Each Python worker deserializes it once and caches it across tasks.

    A plain broadcast cannot hold this package's classes, since the package may not be installed on executors.
    """
    register_pickle_by_value(__package__)
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        if "packed" in broadcast.value:
            broadcast.value["value"] = cloudpickle.loads(broadcast.value.pop("packed"))
        return broadcast.value["value"]

    return get_value


def build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separator bytes to spaces."""
    separators = set(separators)
    return bytes(
        ord(" ") if code in separators else code for code in range(256)
    ).lower()


# Tables for splitting words on ASCII whitespace only, or on every non-alphanumeric ASCII character.
WHITESPACE_SPLIT_TABLE = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_SPLIT_TABLE = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class Words(NamedTuple):
    """Word spans, where word ``w`` is ``data[starts[w]:ends[w]]`` and text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def to_arrow(self) -> pa.LargeBinaryArray:
        return TextBatch(
            self.data.translate(None, b" "), counts_to_offsets(self.ends - self.starts)
        ).to_arrow()


def split_words(texts: TextBatch, translation_table: bytes) -> Words:
    data = texts.data.translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, texts.offsets))


def to_text_batch(strings: Iterable[str | bytes]) -> TextBatch:
    encoded = [text.encode() if isinstance(text, str) else text for text in strings]
    return TextBatch(
        b"".join(encoded), counts_to_offsets([len(text) for text in encoded])
    )
