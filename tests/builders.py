"""Test data builders for tables and files. All names, numbers and contact details are synthetic."""

import csv
import io
import json
import os
import zipfile
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirante.sources.tables import MOVEMENT_COLUMNS, SCHEMAS, table_path

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NOON = datetime(2024, 1, 1, 12)
GUIDES_FILE_NAME = "GUIA DE TURISMO - PESSOA FÍSICA.xlsx"
ACTIVITY_HEADER = [
    "Subclasse Atual - Código",
    "Subclasse Atual - Descrição",
    "Valor Total",
    "Qtd Contribuintes",
]

CODE_LISTS = {
    "municipalities": [
        (5200011, 520001, "Goiânia", "Centro"),
        (5200022, 520002, "Bom Jesus de Goiás", "Lagos"),
        (5200033, 520003, "São João d'Aliança", "Chapada"),
        (5200044, 520004, "Anhanguera", None),
    ],
    "movement_types": [(10, "Primeiro emprego"), (31, "Sem justa causa")],
    "occupations": [(513405, "Garçom")],
    "activity_subclasses": [
        ("5510801", "Hotéis", "Serviços"),
        ("0111301", "Arroz", "Campo"),
    ],
    "activity_outline": [
        (1, "I", None, None, None, None, "ALOJAMENTO E ALIMENTAÇÃO"),
        (2, None, "55", None, None, None, "ALOJAMENTO"),
        (3, None, None, "55.1", None, None, "HOTELARIA"),
        (4, None, None, None, "55.10-8", None, "HOTÉIS E SIMILARES"),
        (5, None, None, None, None, "5510-8/01", "HOTÉIS"),
        (6, None, None, "55.9", None, None, "OUTROS"),
        (7, None, None, None, "55.90-6", None, "OUTROS TIPOS"),
        (8, None, None, None, None, "5590-6/02", "CAMPINGS"),
    ],
    "tourism_activities": [
        (1, "55108", "Outros", None),
        (2, "5510801", "Hospedagem", None),
        (3, "5510801", "Lazer", None),
    ],
}


def _build_arrow_table(schema_ddl: str, rows: Iterable) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, schema_ddl: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(_build_arrow_table(schema_ddl, rows), schema_ddl)


def with_read_counter(rows: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the rows unchanged, incrementing ``read_counter`` each time a row is read."""
    return rows.where(
        udf(lambda: read_counter.add(1) is None, "boolean").asNondeterministic()()
    )


def write_tables(folder: Path, **rows: list) -> str:
    """Write all tables as Parquet from tuples or dicts. Omitted tables use ``CODE_LISTS`` defaults or are empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            _build_arrow_table(schema_ddl, rows.get(name, CODE_LISTS.get(name, []))),
            table_path(str(folder), name),
        )
    return str(folder)


def movements(*row_overrides: dict) -> list[dict]:
    """Build one employment row per override dict, with sequential line numbers. Defaults to an on-time hotel hire."""
    defaults = {
        **dict.fromkeys(MOVEMENT_COLUMNS),
        "received_at": datetime(2024, 2, 27),
        "competenciadec": 202401,
        "competenciamov": 202401,
        "uf": 52,
        "municipio": 520001,
        "subclasse": "5510801",
        "saldomovimentacao": 1,
        "cbo2002ocupacao": 513405,
        "tipomovimentacao": 10,
        "salario": "1412,50",
    }
    return [
        {
            **defaults,
            "source_file": f"2024/EMP{overrides.get('feed', 'MOV')}.txt",
            "line_no": line_no,
            **overrides,
        }
        for line_no, overrides in enumerate(row_overrides, start=1)
    ]


def providers(*row_overrides: dict) -> list[dict]:
    """Build one registry row per override dict, with sequential row IDs and certificate numbers."""
    defaults = {
        "edition": date(2024, 6, 30),
        "member_name": "MEIOS DE HOSPEDAGEM.xlsx",
        "municipio": "Goiânia",
    }
    return [
        {**defaults, "row_id": row_id, "certificado": row_id, **overrides}
        for row_id, overrides in enumerate(row_overrides, start=1)
    ]


def sheet_rows(
    workbook_id: int,
    sheets: dict[str, list[list]],
    file_name: str | None = None,
    day: int = 1,
) -> list[tuple]:
    return [
        (
            workbook_id,
            file_name or f"office{workbook_id}.xlsx",
            datetime(2024, 7, day),
            sheet,
            row_no,
            cells,
        )
        for sheet, rows in sheets.items()
        for row_no, cells in enumerate(rows, start=1)
    ]


def answer(
    *row_overrides: dict, territory: str = "Unidade da Federação", first_key: int = 0
) -> str:
    """Build a statistics API response body. Each row may override place, month, variable, name, kind and value."""
    fields = {
        "place": (f"{territory} (Código)", "52"),
        "place_name": (territory, "Goiás"),
        "month": ("Mês (Código)", "202401"),
        "variable": ("Variável (Código)", "11623"),
        "name": ("Variável", "PMS - Variação mês/mês anterior (M/M-1)"),
        "kind": ("Tipos de índice (Código)", "56728"),
        "kind_name": ("Tipos de índice", "Volume"),
        "value": ("Valor", "1.5"),
    }
    keys = {
        field: f"K{(first_key + index) % len(fields)}"
        for index, field in enumerate(fields)
    }
    header = {keys[field]: label for field, (label, _) in fields.items()}
    defaults = {field: value for field, (_, value) in fields.items()}
    records = [
        {
            keys[f]: value
            for f, value in (defaults | overrides).items()
            if value is not None
        }
        for overrides in row_overrides
    ]
    return json.dumps([header, *records])


def build_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def workbook(sheets: dict[str, list[list] | str], shared_strings: str = "") -> bytes:
    """Build an XLSX file from text rows or raw row XML. Worksheet parts are numbered in reverse tab order."""
    main_ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        relationships = (
            template.format(index, rels_ns, rel_type, part)
            for index, (rel_type, part) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'

    def build_row_xml(row_no: int, cells: list) -> str:
        non_null_cells = (
            (f"{chr(ord('A') + i)}{row_no}", text)
            for i, text in enumerate(cells)
            if text is not None
        )
        cells_xml = "".join(
            f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for cell_ref, text in non_null_cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>'

    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - index}.xml"
        for index, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{main_ns}" xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *(("worksheet", part) for part in sheet_paths.values()),
            ("sharedStrings", "/xl/sharedStrings.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{main_ns}">{shared_strings}</sst>',
    }
    for name, rows in sheets.items():
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(build_row_xml(*row) for row in enumerate(rows, start=1))
        )
        parts[f"xl/{sheet_paths[name]}"] = (
            f'<worksheet xmlns="{main_ns}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    return build_zip(parts)


def write_files(root: Path, files: dict[str, bytes | str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def write_daily_deliveries(
    folder: Path, files: dict[str, bytes | str], start_time: datetime = NOON
) -> str:
    """Write files to a landing directory with modification times one day apart, and return its path."""
    landing_dir = write_files(folder / "landing", files)
    for day_offset, name in enumerate(files):
        os.utime(
            f"{landing_dir}/{name}",
            (0, (start_time + timedelta(day_offset)).timestamp()),
        )
    return landing_dir


def published(folder: Path) -> list[dict[str, str]]:
    """Read the CSV records in a published directory as a non-Spark consumer would."""
    records = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(encoding="utf-8-sig", newline="") as csv_file:
            records += csv.DictReader(csv_file, delimiter=";")
    return records


def assert_rows(result_df: DataFrame, *expected: tuple) -> None:
    """Assert the DataFrame has exactly the expected rows, in any order. Numbers are compared to nine decimal places."""

    def round_numbers(row: tuple) -> tuple:
        return tuple(
            round(float(value), 9) if isinstance(value, float | Decimal) else value
            for value in row
        )

    actual = Counter(map(round_numbers, result_df.collect()))
    assert actual == Counter(
        map(round_numbers, expected)
    ), f"found {sorted(actual.elements(), key=str)}"


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
