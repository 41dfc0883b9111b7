"""Schemas and readers for the input tables, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# The 22 source columns of an employment record, in their usual order.
MOVEMENT_COLUMNS = {
    "competenciamov": "int",
    "uf": "int",
    "municipio": "bigint",
    "subclasse": "string",
    "saldomovimentacao": "int",
    "categoria": "int",
    "cbo2002ocupacao": "bigint",
    "graudeinstrucao": "int",
    "idade": "string",
    "horascontratuais": "string",
    "racacor": "int",
    "sexo": "int",
    "tipoestabelecimento": "int",
    "tipomovimentacao": "bigint",
    "tipodedeficiencia": "int",
    "indtrabintermitente": "int",
    "indtrabparcial": "int",
    "salario": "string",
    "indicadoraprendiz": "int",
    "tamestabjan": "int",
    "origemdainformacao": "int",
    "indicadordeforadoprazo": "int",
}
MOVEMENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in MOVEMENT_COLUMNS.items()
)
FILE_SCHEMA = "file_path string, received_at timestamp_ntz, content binary"

SCHEMAS = {
    "job_movements": (
        f"source_file string, line_no bigint, received_at timestamp_ntz, competenciadec int, {MOVEMENT_SCHEMA}"
    ),
    "provider_rows": (
        "row_id bigint, edition date, member_name string, certificado bigint, nome_fantasia string, "
        "situacao_cadastral string, municipio string, endereco string, telefone string, email string, website string"
    ),
    "revenue_sheet_rows": (
        "workbook_id bigint, file_name string, received_at timestamp_ntz, sheet string, row_no bigint, "
        "cells array<string>"
    ),
    "wellbeing_indicators": (
        "area_id bigint, nome_mun string, variavel string, valor string, ano int, codibge bigint, categoria string"
    ),
    "survey_responses": (
        "response_id bigint, fetched_at timestamp_ntz, table_code int, territorial_level int, body string"
    ),
    "landing_files": FILE_SCHEMA,
    "landing_extras": FILE_SCHEMA,
    "code_list_files": FILE_SCHEMA,
    "municipalities": "codibge bigint, cdibge6d bigint, nome_mun string, regiao_turistica string",
    "movement_types": "codigo bigint, descricao string",
    "occupations": "codigo bigint, descricao string",
    "activity_subclasses": "subclasse string, descricao string, setor string",
    "activity_outline": (
        "row_no bigint, secao string, divisao string, grupo string, classe string, subclasse string, denominacao string"
    ),
    "tourism_activities": "row_no bigint, codigo string, atividade string, descricao string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_column_types(name: str) -> dict[str, str]:
    """Return a mapping of column name to data type for a table's declared schema."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }


def read_code_list(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a code list, including any extra columns beyond its declared schema.

    Extra headers can be arbitrary text, so those columns get positional aliases. Use ``get_extra_headers`` to recover
    the original headers.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    column_types = get_column_types(name)
    extra_columns = (
        col(f"`{header.replace('`', '``')}`").alias(
            f"{name}_{index}", metadata={"heading": header}
        )
        for index, header in enumerate(df.columns)
        if header not in column_types
    )
    return df.select(*column_types, *extra_columns)


def get_extra_headers(df: DataFrame) -> dict[str, str]:
    """Map each extra column added by ``read_code_list`` to its original header."""
    return {
        field.name: field.metadata["heading"]
        for field in df.schema
        if "heading" in field.metadata
    }


def conform_to_schema(df: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    """Select the columns of table ``name``, cast to their declared types, followed by ``extra_columns``."""
    column_types = get_column_types(name)
    cast_columns = (
        col(column).cast(data_type).alias(column)
        for column, data_type in column_types.items()
    )
    return df.select(
        *cast_columns,
        *(column for column in extra_columns if column not in column_types),
    )


def stream_table(
    spark: SparkSession, inbox: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving anywhere under ``inbox``, oldest first, using the schema of table ``name``.

    ``maxFileAge`` is raised because by default Spark skips files over a week older than the newest one, which can
    happen with copied files.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)
