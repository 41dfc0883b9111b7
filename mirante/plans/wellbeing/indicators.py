"""Publish the well-being indicator table and rank municipalities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lag, rank

from mirante.functions.numbers import parse_decimal_comma
from mirante.operators.lookups import lookup
from mirante.sinks.publish import (
    resolve_output_root,
    sink_delimited,
    write_rejection_report,
)
from mirante.sources.delimited import DelimitedFiles, validate_header
from mirante.sources.tables import read_table, get_column_types
from mirante.sources.tree import FileTree

AREA = "wellbeing"

# Source file headers, which are preserved in the published table.
INDICATOR_HEADERS = {
    "nome_mun": "Nome_Mun",
    "variavel": "Variável",
    "valor": "Valor",
    "ano": "Ano",
    "codibge": "CODIBGE",
    "categoria": "Categoria",
}
OUTPUT_HEADERS = {**INDICATOR_HEADERS, "regiao_turistica": "Regiao_Turistica"}

# Scores are rounded to this many decimals for ranking, so floating-point summation order does not break ties.
SCORE_DECIMALS = 9


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wellbeing_indicators")


def _join_region(
    indicators: DataFrame, municipalities: DataFrame, how: str = "left"
) -> DataFrame:
    return lookup(
        indicators, municipalities.select("codibge", "regiao_turistica"), "codibge", how
    )


def publish_indicators(
    indicators: DataFrame, municipalities: DataFrame, root: str
) -> DataFrame:
    with_region = _join_region(indicators, municipalities)
    sink_delimited(with_region, f"{root}/wellbeing_by_region", OUTPUT_HEADERS)
    return with_region


def wellbeing_by_region(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every indicator row unchanged, adding the tourism region by joining on municipality code."""
    municipalities = read_table(spark, data_dir, "municipalities")
    root = resolve_output_root(spark, output_dir)
    return publish_indicators(
        read_indicators(spark, data_dir), municipalities, root
    ).select(*OUTPUT_HEADERS)


def scan_indicator_files(landing: FileTree) -> tuple[DataFrame, DataFrame]:
    """Return the indicators from valid files, and the headers of all files with a ``problem`` for each invalid one."""
    reader = DelimitedFiles(landing.part(AREA, ".csv"), encoding="ISO-8859-1")
    files = reader.headers.withColumn(
        "problem", validate_header(INDICATOR_HEADERS.values())
    )
    headers = {**INDICATOR_HEADERS, "area_id": "Área"}
    types = get_column_types("wellbeing_indicators")
    return reader.read(headers, files.where("problem IS NULL"), types=types), files


def wellbeing_from_files(
    spark: SparkSession, data_dir: str, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the indicators directly from the Latin-1 files under ``landing_dir/wellbeing``."""
    indicators, files = scan_indicator_files(FileTree(spark, landing_dir, AREA))
    root = resolve_output_root(spark, output_dir)
    write_rejection_report(files, ["file_path"], root, "wellbeing_by_region")
    published = publish_indicators(
        indicators, read_table(spark, data_dir, "municipalities"), root
    )
    return published.select("file_path", *OUTPUT_HEADERS)


def wellbeing_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known municipality's mean score per category and year, with its regional rank and previous score."""
    scores = (
        read_indicators(spark, data_dir)
        .distinct()
        .groupBy("ano", "categoria", "codibge")
        .agg(avg(parse_decimal_comma("valor")).alias("score"))
        .dropna(subset="score")
    )
    rank_window = Window.partitionBy("ano", "categoria", "regiao_turistica").orderBy(
        F.round("score", SCORE_DECIMALS).desc()
    )
    return _join_region(
        scores, read_table(spark, data_dir, "municipalities"), "inner"
    ).select(
        "ano",
        "categoria",
        "codibge",
        "regiao_turistica",
        "score",
        rank().over(rank_window).alias("place"),
        lag("score")
        .over(Window.partitionBy("categoria", "codibge").orderBy("ano"))
        .alias("previous_score"),
    )
