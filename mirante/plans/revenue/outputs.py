"""Publish the three revenue tables from stored sheet rows or directly from workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from mirante.operators.reshape import pivot_to_array, expand_pivot_columns
from mirante.operators.tasks import run_concurrently, repartition_for_compute
from mirante.plans.revenue import sheets
from mirante.sinks.publish import (
    resolve_output_root,
    sink_delimited,
    write_rejection_report,
)
from mirante.sources.archives import list_file_sources
from mirante.sources.tables import get_extra_headers, read_code_list, read_table
from mirante.sources.tree import FileTree
from mirante.sources.workbooks import scan_workbook_sheets, filter_valid_workbooks
from mirante.workspace import materialize

AREA = "revenue"

# Output columns, in order, mapped to the headers that the dashboard expects.
ACTIVITY_HEADINGS = {
    "subclasse": "Cód Subclasse Atual",
    "descricao": "Subclasse Atual",
    "valor_total": "Valor Total",
    "qtd_contribuintes": "Qtd Contribuintes",
    "periodo": "Data",
    "atividade": "Atividade",
}
TOWN_HEADINGS = {
    "municipio": "Município",
    "ano_mes": "Ano-Mês",
    "valor": "Valor",
    "codibge": "CODIBGE",
    "cdibge6d": "CDIBGE6D",
    "nome_mun": "Nome_Mun",
    "regiao_turistica": "Regiao_Turistica",
}
TAX_KEY_HEADINGS = {"workbook_id": "Planilha", "ano_mes": "Ano-Mês"}


def publish_by_activity(
    rows_df: DataFrame, outline_df: DataFrame, output_root: str
) -> DataFrame:
    revenue_df = materialize(
        sheets.activity_revenue(rows_df, sheets.get_activity_sections(outline_df)),
        "activity-revenue",
    )
    sink_delimited(revenue_df, f"{output_root}/revenue_by_activity", ACTIVITY_HEADINGS)
    return revenue_df


def publish_by_town(
    rows_df: DataFrame, municipalities_df: DataFrame, output_root: str
) -> DataFrame:
    revenue_df = sheets.town_revenue(rows_df, municipalities_df)
    sink_delimited(
        revenue_df,
        f"{output_root}/revenue_by_municipality",
        TOWN_HEADINGS | get_extra_headers(revenue_df),
    )
    return revenue_df


def publish_by_tax(rows_df: DataFrame, output_root: str) -> DataFrame:
    """Write the wide table and the rejection report. Return long format, since the wide schema depends on the data."""
    validation_df = materialize(sheets.check_tax_sheets(rows_df), "tax-sheets")
    write_rejection_report(
        validation_df, sheets.WORKBOOK_KEY, output_root, "revenue_by_tax"
    )

    keys = list(TAX_KEY_HEADINGS)
    cells_df = sheets.unpivot_tax_sheets(rows_df, validation_df)
    pivoted_df, tax_names = pivot_to_array(
        cells_df, keys, "imposto", "valor", ["workbook_id", "row_no"]
    )
    wide_df, headers = expand_pivot_columns(pivoted_df, tax_names)
    sink_delimited(wide_df, f"{output_root}/revenue_by_tax", TAX_KEY_HEADINGS | headers)

    long_df = pivoted_df.select(*keys, posexplode("values").alias("place", "valor"))
    tax_name = lit(tax_names).cast("array<string>")[col("place")].alias("imposto")
    return long_df.select(*keys, tax_name, expr("place + 1 AS column_no"), "valor")


def revenue_by_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue and taxpayers per activity and month, with each activity's section."""
    outline_df = read_table(spark, data_dir, "activity_outline")
    return publish_by_activity(
        sheets.read_sheet_rows(spark, data_dir),
        outline_df,
        resolve_output_root(spark, output_dir),
    )


def revenue_by_municipality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish revenue per municipality and month with the tourism region, excluding totals and other states."""
    municipalities_df = read_code_list(spark, data_dir, "municipalities")
    return publish_by_town(
        sheets.read_sheet_rows(spark, data_dir),
        municipalities_df,
        resolve_output_root(spark, output_dir),
    )


def revenue_by_tax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per workbook and month with one column per tax, and return the table in long format."""
    return publish_by_tax(
        sheets.read_sheet_rows(spark, data_dir), resolve_output_root(spark, output_dir)
    )


def scan_revenue_workbooks(
    landing: FileTree, sheet_names: Sequence[str] | None = None
) -> DataFrame:
    """Parse each workbook once into rows by ``file_path``. If ``sheet_names`` is set, read only those and require them all."""
    workbooks_df = repartition_for_compute(
        list_file_sources(landing.part(AREA, ".xlsx")), "file_path"
    )
    return materialize(
        scan_workbook_sheets(workbooks_df, sheet_names, required=sheet_names or ()),
        "sheet-rows",
    )


def revenue_from_workbooks(
    spark: SparkSession, data_dir: str, landing_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all three revenue tables from the workbooks under ``landing_dir/revenue``.

    Returns their union, with columns file_path, sheet, periodo, item, label and valor.
    """
    parsed_df = scan_revenue_workbooks(
        FileTree(spark, landing_dir, AREA), sheets.SHEETS
    )
    rows_df = filter_valid_workbooks(parsed_df, ["file_path"]).withColumnRenamed(
        "file_path", "workbook_id"
    )
    output_root = resolve_output_root(spark, output_dir)
    by_activity_df, by_town_df, by_tax_df, _ = run_concurrently(
        spark,
        lambda: publish_by_activity(
            rows_df, read_table(spark, data_dir, "activity_outline"), output_root
        ),
        lambda: publish_by_town(
            rows_df, read_code_list(spark, data_dir, "municipalities"), output_root
        ),
        lambda: publish_by_tax(rows_df, output_root),
        lambda: write_rejection_report(
            parsed_df, ["file_path"], output_root, "revenue_from_workbooks"
        ),
    )

    def select_for_union(sheet: str, df: DataFrame, *columns: str) -> DataFrame:
        return df.selectExpr("workbook_id", f"'{sheet}'", *columns)

    return (
        select_for_union(
            sheets.BY_ACTIVITY,
            by_activity_df,
            "periodo",
            "subclasse",
            "atividade",
            "valor_total",
        )
        .union(
            select_for_union(
                sheets.BY_TOWN,
                by_town_df,
                "ano_mes",
                "municipio",
                "regiao_turistica",
                "valor",
            )
        )
        .union(
            select_for_union(
                sheets.BY_TAX,
                by_tax_df.dropna(subset="valor"),
                "ano_mes",
                "imposto",
                "NULL",
                "valor",
            )
        )
        .toDF("file_path", "sheet", "periodo", "item", "label", "valor")
    )
