"""A Spark data source that reads blocks of delimited files with filter pushdown.

Filters on file-level columns prune blocks without opening the file. Filters on record fields parse only the filtered
field; the remaining fields are extracted, parsed and sent to Spark only for matching records. The block manifest is
a workspace table with one input partition per part file, so the input file listing is never collected to the driver.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirante.operators.tasks import register_pickle_by_value
from mirante.sources.records import get_record_layout
from mirante.sources.storage import open_file, open_file_system
from mirante.workspace import create_temp_folder

# Buffer blocks until they reach this size, so that many small files cost no more than a few large ones.
BATCH_BYTES = 2 * 2**20

_INTEGER_PATTERN = re.compile(r" *([+-]?)0*([0-9]{1,19}) *")

_COMPARISONS = {
    datasource.EqualTo: pc.equal,
    datasource.GreaterThan: pc.greater,
    datasource.GreaterThanOrEqual: pc.greater_equal,
    datasource.LessThan: pc.less,
    datasource.LessThanOrEqual: pc.less_equal,
    datasource.StringStartsWith: pc.starts_with,
    datasource.StringEndsWith: pc.ends_with,
    datasource.StringContains: pc.match_substring,
}


def _get_filter_column(condition: datasource.Filter) -> str:
    return (
        _get_filter_column(condition.child)
        if isinstance(condition, datasource.Not)
        else condition.attribute[0]
    )


def _evaluate_filter(condition: datasource.Filter, values: pa.Array) -> pa.BooleanArray:
    """Evaluate a filter against each value using SQL three-valued logic."""
    match condition:
        case datasource.Not(child):
            return pc.invert(_evaluate_filter(child, values))
        case datasource.IsNull() | datasource.EqualNullSafe(value=None):
            return pc.is_null(values)
        case datasource.IsNotNull():
            return pc.is_valid(values)
        case datasource.EqualNullSafe(value=value):
            return pc.equal(values, value).fill_null(False)
        case datasource.In(value=value_set):
            is_member = pc.is_in(
                values, pa.array(value_set, values.type), skip_nulls=True
            )
            return pc.if_else(
                is_member if None in value_set else pc.is_valid(values), is_member, None
            )
    return _COMPARISONS[type(condition)](values, condition.value)


def _parse_integer(text: str, bits: int) -> int | None:
    number = (
        int("".join(match.groups()))
        if (match := _INTEGER_PATTERN.fullmatch(text))
        else None
    )
    return number if match and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


class BlockReader(datasource.DataSourceReader):
    def __init__(self, schema: StructType, settings: dict):
        self._schema = to_arrow_schema(schema)
        self._root = settings["root"]
        self._blocks = settings["blocks"]
        self._fields = settings["fields"]
        self._layout = get_record_layout(settings["encoding"], settings["multiline"])
        self._null_tokens = pa.array(["", *settings["null_tokens"]])
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down filters on string and integer columns, and yield the rest for Spark to evaluate."""
        for condition in filters:
            if self._schema.field(_get_filter_column(condition)).type in (
                pa.string(),
                pa.int32(),
                pa.int64(),
            ):
                self._filters.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        fs, folder = open_file_system(self._blocks)
        file_names = (
            entry.base_name for entry in fs.get_file_info(FileSelector(folder))
        )
        return [
            datasource.InputPartition(name)
            for name in sorted(file_names)
            if name.startswith("part-")
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        with open_file(self._blocks, partition.value) as manifest_file:
            blocks = pq.ParquetFile(pa.py_buffer(manifest_file.read())).read(
                use_threads=False
            )
        for condition in self._filters:
            if (name := _get_filter_column(condition)) in blocks.column_names:
                blocks = blocks.filter(_evaluate_filter(condition, blocks[name]))

        buffer, start, buffered_bytes = [], 0, 0
        for end, (path, block) in enumerate(
            zip(blocks["file_path"].to_pylist(), blocks["_block"].to_pylist()), 1
        ):
            with open_file(self._root, path) as stream:
                buffer.append(self._layout.data_records(stream, block))
            if (
                buffered_bytes := buffered_bytes + buffer[-1].nbytes
            ) >= BATCH_BYTES or end == len(blocks):
                yield self._batch(
                    blocks[start:end].combine_chunks().to_batches()[0], buffer
                )
                buffer, start, buffered_bytes = [], end, 0

    def _typed(self, raw_values: pa.Array, data_type: pa.DataType) -> pa.Array:
        if data_type == pa.string():
            return pc.if_else(pc.is_in(raw_values, self._null_tokens), None, raw_values)
        encoded = raw_values.dictionary_encode()
        normalized = pc.if_else(
            pc.is_in(encoded.dictionary, self._null_tokens), "", encoded.dictionary
        )
        numbers = map(
            partial(_parse_integer, bits=data_type.bit_width), normalized.to_pylist()
        )
        return pa.array(numbers, data_type).take(encoded.indices)

    def _batch(
        self, blocks: pa.RecordBatch, records_by_block: list[pa.ListArray]
    ) -> pa.RecordBatch:
        records = pa.concat_arrays(records_by_block)
        counts = np.array(list(map(len, records_by_block)))
        block_indices = np.repeat(np.arange(len(blocks)), counts)
        offsets = records.offsets.to_numpy()
        field_positions = (
            blocks["_block"]
            .field("positions")
            .flatten()
            .to_numpy()
            .reshape(len(blocks), -1)
        )

        def build_column(name: str, row_ids: np.ndarray) -> pa.Array:
            if name in self._fields:
                position = field_positions[
                    block_indices[row_ids], self._fields.index(name)
                ]
                indices = offsets[row_ids] + position
                values = records.values.take(
                    pa.array(
                        indices, mask=(position < 0) | (indices >= offsets[row_ids + 1])
                    )
                )
                return self._typed(values, self._schema.field(name).type)
            if name == "record_no":
                record_no_offsets = np.maximum(
                    blocks["_block"].field("before").to_numpy(), 1
                ) - (np.cumsum(counts) - counts)
                return pa.array(record_no_offsets[block_indices[row_ids]] + row_ids)
            return blocks[name].take(block_indices[row_ids])

        row_ids = np.arange(len(records))
        for condition in self._filters:
            if (name := _get_filter_column(condition)) not in blocks.column_names:
                row_ids = (
                    pa.array(row_ids)
                    .filter(_evaluate_filter(condition, build_column(name, row_ids)))
                    .to_numpy()
                )
        return pa.record_batch(
            [build_column(name, row_ids) for name in self._schema.names], self._schema
        )


class DelimitedBlockDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "delimited_blocks"

    def reader(self, schema: StructType) -> BlockReader:
        return BlockReader(schema, json.loads(self.options["settings"]))


_REGISTERED_SESSIONS: WeakSet[SparkSession] = WeakSet()
_REGISTRATION_LOCK = Lock()

# Concurrent loads would each start a Python worker on the driver, and those workers stay in memory.
_LOAD_LOCK = Lock()


def load_blocks(
    blocks: DataFrame,
    record_schema: StructType,
    condition: Column | None,
    **settings: object,
) -> DataFrame:
    """Load the records matching ``condition``, with file-level columns followed by those in ``record_schema``.

    Each partition of ``blocks`` is read by one task.

    Spark 4.1 reuses a Python data source's reader, including its pushed filters, for every later scan of the same
    load. Only ``condition`` may therefore be pushed down; a nondeterministic filter acts as a barrier to all others.
    """
    spark = blocks.sparkSession
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    with _REGISTRATION_LOCK:
        if spark not in _REGISTERED_SESSIONS:
            register_pickle_by_value(__package__)
            spark.dataSource.register(DelimitedBlockDataSource)
            _REGISTERED_SESSIONS.add(spark)

    manifest_path = f"{create_temp_folder(spark, 'blocks')}/rows"
    blocks.write.parquet(manifest_path)
    schema = StructType(
        blocks.drop("_block").schema.fields + record_schema.fields
    ).toNullable()
    options = {"settings": json.dumps({**settings, "blocks": manifest_path})}
    with _LOAD_LOCK:
        records = spark.read.load(
            None, DelimitedBlockDataSource.name(), schema, **options
        )
    return (records if condition is None else records.where(condition)).where(
        spark_partition_id() >= 0
    )
