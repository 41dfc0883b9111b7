"""Import published code list releases into the reference tables that the other jobs read.

A *version* is one code list in one file. All versions of all lists are decoded and validated in a single plan.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    arrays_zip,
    col,
    concat,
    count,
    desc,
    exists,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    row_number,
    struct,
    transform,
    when,
)

from mirante.functions.codes import pad_code
from mirante.functions.numbers import parse_integer
from mirante.functions.text import base_name
from mirante.operators.lookups import join_group_records, lookup
from mirante.operators.ordered import get_block_id, add_row_number
from mirante.operators.tasks import repartition_for_compute, register_pickle_by_value
from mirante.sinks.publish import write_rejection_report, write_parquet_tables
from mirante.sources.archives import (
    ensure_source_column,
    open_source,
    list_file_sources,
)
from mirante.sources.delimited import RECORD_SCHEMA, parse_records
from mirante.sources.tables import get_column_types, table_path
from mirante.sources.tree import FileTree
from mirante.sources.unpacking import capture_decode_errors, unpack
from mirante.sources.workbooks import sheet_rows
from mirante.workspace import materialize

LANDING_AREA = "lists"
VERSION_KEY = ["list_name", "file_path"]


class CodeList(NamedTuple):
    """Source format of a code list: delimited text in an ``encoding``, or a ``sheet`` given by name or position.

    ``headings`` holds the source headers in table column order. If it is empty, columns are matched by position.
    """

    file_name: str
    headings: tuple[str, ...] = ()
    encoding: str | None = None
    sheet: str | int | None = None
    keeps_further: bool = False


CODE_LISTS = {
    "municipalities": CodeList(
        "regioes.csv",
        ("CODIBGE", "CDIBGE6D", "Nome_Mun", "Regiao_Turistica"),
        "ISO-8859-1",
        keeps_further=True,
    ),
    "activity_subclasses": CodeList(
        "subclasses.csv",
        ("Subclasse", "Descrição", "Setor"),
        "UTF-8",
        keeps_further=True,
    ),
    "tourism_activities": CodeList(
        "turismo.csv", ("Código CNAE", "Atividade", "Descrição"), "UTF-8"
    ),
    "activity_outline": CodeList(
        "estrutura.xlsx",
        ("Seção", "Divisão", "Grupo", "Classe", "Subclasse", "Denominação"),
        sheet=1,
    ),
    "movement_types": CodeList("layout.xlsx", sheet="tipomovimentação"),
    "occupations": CodeList("layout.xlsx", sheet="cbo2002ocupação"),
}


def _decode_version(version: dict) -> Iterator[dict]:
    spec = CODE_LISTS[version["list_name"]]
    with open_source(version["source"]) as stream:
        if spec.encoding:
            yield from parse_records(stream, spec.encoding, strict=True)
        else:
            yield from sheet_rows(stream.read(), [spec.sheet])


def _versions(files: DataFrame, list_names: Iterable[str]) -> DataFrame:
    """Return every version of the given lists, joined with the expected schema of its list."""
    spec_rows = []
    for list_name in list_names:
        spec = CODE_LISTS[list_name]
        column_types = {
            column: data_type
            for column, data_type in get_column_types(list_name).items()
            if column != "row_no"
        }
        spec_rows.append(
            {
                "list_name": list_name,
                "file_name": spec.file_name,
                "named": list(spec.headings),
                "keeps_further": spec.keeps_further,
                "is_keyed": "row_no" not in get_column_types(list_name),
                "columns": list(column_types),
                "is_whole": [
                    data_type == "bigint" for data_type in column_types.values()
                ],
            }
        )
    files = files.withColumn("file_name", base_name("file_path"))
    return lookup(
        files,
        files.sparkSession.createDataFrame(pa.Table.from_pylist(spec_rows)),
        "file_name",
        "inner",
    )


def _resolve_layouts(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve each version's column ``names`` and ``positions``, recording file or header errors in ``problem``."""
    headers = records.where("row_no = 1 OR problem IS NOT NULL").groupBy(*VERSION_KEY)
    headers = headers.agg(
        F.max("cells").alias("headings"), F.max("problem").alias("problem")
    )
    extra_positions_sql = "transform(headings, (text, at) -> if(keeps_further AND NOT array_contains(named, text), at, NULL))"
    schema_positions_sql = "transform(columns, (name, at) -> if(size(named) = 0, at, int(array_position(headings, named[at]) - 1)))"
    error_sql = """
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN size(missing) > 0 THEN 'missing headings: ' || array_join(missing, ', ')
             WHEN size(filter(headings, text -> array_contains(named, text))) > size(named)
               OR size(array_distinct(transform(names, name -> lower(name)))) < size(names) THEN 'repeated column' END
    """
    return (
        versions.join(headers, VERSION_KEY, "left")
        .withColumn("headings", expr("nvl(headings, array())"))
        .withColumns(
            {
                "further": array_compact(expr(extra_positions_sql)),
                "missing": array_except("named", "headings"),
            }
        )
        .withColumn(
            "names", expr("concat(columns, transform(further, at -> headings[at]))")
        )
        .withColumns(
            {
                "positions": concat(expr(schema_positions_sql), "further"),
                "problem": expr(error_sql),
            }
        )
        .select(
            *VERSION_KEY,
            "received_at",
            "is_keyed",
            "is_whole",
            "names",
            "positions",
            "problem",
        )
    )


def _extract_data_rows(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the non-blank data rows, renumbered, with their column ``values`` as strings."""
    valid_layouts = layouts.where("problem IS NULL").select(
        *VERSION_KEY, "is_whole", "positions"
    )
    joined = join_group_records(
        records.where("row_no > 1"), valid_layouts, VERSION_KEY, get_block_id("row_no")
    )
    projected = joined.withColumn(
        "texts", expr("transform(positions, at -> get(cells, at))")
    )
    normalized_values = transform(
        "texts",
        lambda text, index: when(
            get("is_whole", index), parse_integer(text).cast("string")
        )
        .when(
            (index == 0) & (col("list_name") == "activity_subclasses"), pad_code(text)
        )
        .otherwise(text),
    )
    non_blank_rows = projected.where(exists("texts", isnotnull))
    rows = non_blank_rows.select(
        *VERSION_KEY, col("row_no").alias("place"), normalized_values.alias("values")
    )
    return add_row_number(
        rows, VERSION_KEY, ["place"], get_block_id("place"), into="row_no"
    ).drop("place")


def _validate_versions(layouts: DataFrame, rows: DataFrame) -> DataFrame:
    """Validate each version's rows and flag the latest valid version of each list as ``is_current``."""
    counts = rows.groupBy(*VERSION_KEY).agg(
        count("*").alias("entries"), expr("count(DISTINCT values[0]) AS codes")
    )
    error = expr("""
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN entries IS NULL THEN 'no such sheet, or no rows'
             WHEN is_keyed AND codes < entries THEN 'missing or repeated code' END
    """)
    latest_valid_window = Window.partitionBy("list_name").orderBy(
        "problem", desc("received_at"), desc("file_path")
    )
    validated = layouts.join(counts, VERSION_KEY, "left").withColumn("problem", error)
    is_current = isnull("problem") & (row_number().over(latest_valid_window) == 1)
    return validated.select(
        *VERSION_KEY, "received_at", "names", "problem", is_current.alias("is_current")
    )


def _typed(list_name: str, columns: Iterable[str]) -> list[Column]:
    column_types = get_column_types(list_name)
    return [
        col("values")[index].cast(column_types.get(column, "string")).alias(column)
        for index, column in enumerate(columns)
    ]


class ListVersions:
    """All versions of the given code lists, decoded and validated.

    ``files`` must have ``file_path``, ``received_at`` and either ``content`` or ``source``. ``judged`` has one row
    per version, with its column ``names``, the rejection reason (if any) in ``problem``, and an ``is_current`` flag.
    """

    def __init__(self, files: DataFrame, list_names: Iterable[str] = tuple(CODE_LISTS)):
        register_pickle_by_value(__name__)
        versions = _versions(ensure_source_column(files), list_names)
        decode_requests = repartition_for_compute(
            versions.select(
                *VERSION_KEY, struct("list_name", "source").alias("version")
            ),
            *VERSION_KEY,
        )
        records = unpack(
            decode_requests,
            capture_decode_errors(_decode_version),
            f"{RECORD_SCHEMA}, problem string",
            "version",
        )
        records = materialize(records, "list-records")
        layouts = materialize(_resolve_layouts(versions, records), "list-layouts")
        self._rows = materialize(_extract_data_rows(records, layouts), "list-rows")
        self.judged = materialize(
            _validate_versions(layouts, self._rows), "list-versions"
        )

    def accepted(self, *list_names: str) -> DataFrame:
        """Return the rows of ``judged`` for the valid versions of the given lists."""
        return self.judged.where(isnull("problem") & col("list_name").isin(*list_names))

    def accepted_rows(self, *list_names: str) -> DataFrame:
        """Return the data rows of the given lists' valid versions, with ``row_no`` and ``values`` as strings."""
        list_rows = self._rows.where(col("list_name").isin(*list_names))
        return join_group_records(
            list_rows, self.accepted(*list_names), VERSION_KEY, get_block_id("row_no")
        )

    def entries(self, list_name: str) -> DataFrame:
        """Return the rows of one list's valid versions, with its schema columns, ``file_path`` and ``is_current``."""
        columns = [
            column for column in get_column_types(list_name) if column != "row_no"
        ]
        return self.accepted_rows(list_name).select(
            *_typed(list_name, columns), "file_path", "is_current"
        )

    def current_tables(self) -> dict[str, DataFrame]:
        """Return the current version of each list that has a valid one, including any extra columns."""
        tables = {}
        for list_name, file_path, columns in (
            self.judged.where("is_current").select(*VERSION_KEY, "names").collect()
        ):
            version_rows = self._rows.where(
                (col("list_name") == list_name) & (col("file_path") == file_path)
            )
            tables[list_name] = version_rows.select(
                *get_column_types(list_name).keys() & {"row_no"},
                *_typed(list_name, columns),
            ).hint("rebalance")
        return tables


def import_code_lists(
    spark: SparkSession, data_dir: str, landing_dir: str
) -> DataFrame:
    """Write the latest valid version of each code list under ``landing_dir/lists`` to ``data_dir``.

    A version is rejected and reported if it is unreadable, lacks a required header, has no rows, has a duplicate
    column, or has a missing or duplicate code. A list with no valid version is left unchanged. The municipality and
    activity subclass lists keep any extra columns. Returns the cells of all valid versions, each with an
    ``is_current`` flag.
    """
    versions = ListVersions(
        list_file_sources(FileTree(spark, landing_dir, LANDING_AREA))
    )
    write_rejection_report(versions.judged, VERSION_KEY, data_dir, "code_lists")
    write_parquet_tables(
        spark,
        {
            table_path(data_dir, list_name): df
            for list_name, df in versions.current_tables().items()
        },
    )
    cells = inline(arrays_zip("names", "values")).alias("column_name", "value")
    return versions.accepted_rows(*CODE_LISTS).select(
        *VERSION_KEY, "row_no", cells, "is_current"
    )
