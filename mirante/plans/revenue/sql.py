"""DuckDB SQL equivalents of the revenue jobs."""

from mirante.functions.sql import (
    format_literals,
    money,
    pad_code_sql,
    is_valid_month_sql,
)
from mirante.plans.activities.sql import ACTIVITY_HIERARCHY, TOURISM_GROUPS
from mirante.plans.revenue.sheets import OTHER_STATES

IS_DETAIL = (
    "cells[2] <> 'Soma:' AND cells[1] IS DISTINCT FROM 'Subclasse Atual - Código'"
)

CURRENT_WORKBOOKS = """(
SELECT file_name, first(workbook_id ORDER BY received_at DESC, workbook_id DESC) AS workbook_id
FROM revenue_sheet_rows GROUP BY file_name)"""

PERIOD_COLUMNS = """(
SELECT * FROM (SELECT workbook_id, sheet, unnest(cells) AS ano_mes, generate_subscripts(cells, 1)::INT AS col_no
               FROM revenue_sheet_rows WHERE row_no = 1 AND sheet IN ('Município', 'Receita'))
WHERE col_no > 1 AND ano_mes <> 'Soma:')"""

CROSSTAB_CELLS = f"""(
SELECT workbook_id, sheet, row_no, col_no, ano_mes, cells[1] AS name, name IS NOT DISTINCT FROM 'Soma:' AS is_total,
       {money("cells[col_no]")} AS valor
FROM revenue_sheet_rows JOIN {PERIOD_COLUMNS} USING (workbook_id, sheet) WHERE row_no > 1)"""

REVENUE_BY_ACTIVITY = f"""
SELECT workbook_id, row_no, code AS subclasse, cells[2] AS descricao, {money("cells[3]")} AS valor_total,
       CASE WHEN regexp_full_match(cells[4], '[0-9]{{1,18}}') THEN TRY_CAST(cells[4] AS BIGINT) END
           AS qtd_contribuintes,
       periodo, secao_nome AS atividade
FROM (SELECT *, {pad_code_sql("cells[1]")} AS code,
             last_value(CASE WHEN {is_valid_month_sql("cells[1]")} AND cells[2] IS NULL THEN cells[1] END IGNORE NULLS)
                 OVER (PARTITION BY workbook_id ORDER BY row_no) AS periodo
      FROM revenue_sheet_rows WHERE sheet = 'CNAE')
LEFT JOIN ({ACTIVITY_HIERARCHY}) h ON h.subclasse = code
WHERE {IS_DETAIL}
"""

REVENUE_BY_MUNICIPALITY = f"""
SELECT workbook_id, row_no, municipio, ano_mes, valor, codibge, cdibge6d, nome_mun, regiao_turistica
FROM (SELECT *, if(name = 'BOM JESUS', 'BOM JESUS DE GOIAS', name) AS municipio FROM {CROSSTAB_CELLS})
LEFT JOIN municipalities ON municipio = translate(upper(nome_mun), 'ÁÂÃÉÊÍÓÔÕÚÇ', 'AAAEEIOOOUC')
WHERE sheet = 'Município' AND NOT is_total AND coalesce(name, '') NOT IN ({format_literals(OTHER_STATES)})
"""

REVENUE_BY_TAX = f"""
WITH taxed AS (SELECT * FROM {CROSSTAB_CELLS} WHERE sheet = 'Receita' AND name <> 'Soma:'),
accepted AS (SELECT * FROM taxed WHERE workbook_id NOT IN (
                 SELECT workbook_id FROM taxed GROUP BY workbook_id, name, ano_mes HAVING count(*) > 1)),
taxes AS (SELECT name, min([workbook_id, row_no]) AS appearance FROM accepted GROUP BY name),
grid AS (SELECT workbook_id, ano_mes, unnest(names) AS name, generate_subscripts(names, 1)::INT AS column_no
         FROM (SELECT DISTINCT workbook_id, ano_mes, (SELECT list(name ORDER BY appearance) FROM taxes) AS names
               FROM accepted))
SELECT workbook_id, ano_mes, name AS imposto, column_no, valor
FROM grid LEFT JOIN accepted USING (workbook_id, ano_mes, name)
"""

REPORT_LINES_RENUMBERED = f"""
SELECT workbook_id, row_number() OVER (PARTITION BY workbook_id ORDER BY row_no) - 1 AS line_index, row_no,
       cells[1] AS codigo, cells[2] AS descricao
FROM (SELECT *, bool_or(cells[1] = 'Subclasse Atual - Código')
                    OVER (PARTITION BY workbook_id ORDER BY row_no) AS started
      FROM revenue_sheet_rows WHERE sheet = 'CNAE')
WHERE started AND {IS_DETAIL}
"""

REVENUE_FILLED_MONTHS = f"""
SELECT workbook_id, row_no, col_no, name AS municipio, ano_mes, coalesce(valor, 0) AS valor_or_zero,
       last_value(valor IGNORE NULLS) OVER (PARTITION BY workbook_id, row_no ORDER BY col_no) AS valor_carried
FROM {CROSSTAB_CELLS} WHERE sheet = 'Município' AND NOT is_total
"""

REVENUE_TOTAL_CHECK = f"""
SELECT workbook_id, sheet, col_no, ano_mes, coalesce(sum(valor) FILTER (NOT is_total), 0)::DECIMAL(28,2) AS computed,
       first(valor ORDER BY row_no DESC) FILTER (is_total) AS printed,
       CASE WHEN printed IS NULL THEN 'no_total' WHEN printed = computed THEN 'ok' ELSE 'differs' END AS status
FROM {PERIOD_COLUMNS} LEFT JOIN {CROSSTAB_CELLS} USING (workbook_id, sheet, col_no, ano_mes)
GROUP BY workbook_id, sheet, col_no, ano_mes
"""

REVENUE_CROSS_SHEET_CHECK = f"""
SELECT workbook_id, TRY_CAST(periodo AS INT) AS ano_mes,
       (sum(valor) FILTER (sheet = 'CNAE'))::DECIMAL(28,2) AS by_activity,
       (sum(valor) FILTER (sheet = 'Município'))::DECIMAL(28,2) AS by_town,
       (sum(valor) FILTER (sheet = 'Receita'))::DECIMAL(28,2) AS by_tax,
       coalesce(by_activity = by_town AND by_town = by_tax, false) AS agrees
FROM (SELECT workbook_id, 'CNAE' AS sheet, periodo, valor_total AS valor FROM ({REVENUE_BY_ACTIVITY})
      UNION ALL SELECT workbook_id, sheet, ano_mes, valor FROM {CROSSTAB_CELLS}
                WHERE if(sheet = 'Receita', name = 'ICMS', NOT is_total))
WHERE {is_valid_month_sql("periodo")} AND valor IS NOT NULL GROUP BY workbook_id, periodo
"""

REVENUE_RESEND_REPLACE = f"""
SELECT workbook_id, row_no, file_name, periodo, subclasse, valor_total, qtd_contribuintes, atividade
FROM ({REVENUE_BY_ACTIVITY}) JOIN {CURRENT_WORKBOOKS} USING (workbook_id)
"""

CURRENT_TOWN_REVENUE = f"(SELECT * FROM ({REVENUE_BY_MUNICIPALITY}) SEMI JOIN {CURRENT_WORKBOOKS} USING (workbook_id))"

TOURISM_REVENUE_SHARE = f"""
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY periodo), 0)::DOUBLE AS share
FROM (SELECT periodo, tourism.atividade, coalesce(sum(valor_total), 0)::DECIMAL(28,2) AS revenue,
             coalesce(sum(qtd_contribuintes), 0)::BIGINT AS taxpayers
      FROM ({REVENUE_RESEND_REPLACE}) LEFT JOIN ({TOURISM_GROUPS}) tourism ON codigo = subclasse
      WHERE periodo IS NOT NULL GROUP BY ALL)
"""

REGIONAL_REVENUE_GROWTH = f"""
WITH monthly AS (SELECT regiao_turistica, TRY_CAST(ano_mes AS INT) AS ano_mes,
                        coalesce(sum(valor), 0)::DECIMAL(28,2) AS revenue
                 FROM {CURRENT_TOWN_REVENUE} WHERE {is_valid_month_sql("ano_mes")} GROUP BY 1, 2)
SELECT m.*, sum(m.revenue) OVER (PARTITION BY m.regiao_turistica, m.ano_mes // 100 ORDER BY m.ano_mes) AS year_to_date,
       b.revenue AS year_before,
       CASE WHEN b.revenue > 0 THEN (m.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS growth
FROM monthly m
LEFT JOIN monthly b ON b.regiao_turistica IS NOT DISTINCT FROM m.regiao_turistica AND b.ano_mes = m.ano_mes - 100
"""

REVENUE_CONCENTRATION = f"""
SELECT *, row_number() OVER largest_first::INT AS place,
       revenue::DOUBLE / sum(revenue) OVER whole_year::DOUBLE AS share,
       sum(revenue) OVER largest_first::DOUBLE / sum(revenue) OVER whole_year::DOUBLE AS cumulative_share
FROM (SELECT TRY_CAST(ano_mes[:4] AS INT) AS ano, codibge, sum(valor)::DECIMAL(28,2) AS revenue
      FROM {CURRENT_TOWN_REVENUE}
      WHERE codibge IS NOT NULL AND {is_valid_month_sql("ano_mes")} GROUP BY ALL HAVING revenue > 0)
WINDOW whole_year AS (PARTITION BY ano), largest_first AS (PARTITION BY ano ORDER BY revenue DESC, codibge)
"""


def _suppression_costs_sql(level: int, parent_code: str) -> str:
    """Build CTEs that map one level's nodes to their parents and compute each parent's minimum suppression cost."""
    return f"""
children_{level} AS (
    SELECT * REPLACE (if(taxpayers < 3, 'inf'::DOUBLE, shown) AS shown), {parent_code} AS parent,
           row_number() OVER (PARTITION BY workbook_id, periodo, {parent_code}
                              ORDER BY taxpayers >= 3, if(taxpayers < 3, 0, hiding - shown), code) AS turn
    FROM (FROM nodes_{level} UNION ALL BY NAME FROM leaves WHERE code = 'other' AND {level} = 1)),
nodes_{level - 1} AS (
    SELECT *, with_two < with_none AS hides_two, least(with_two, with_none) AS shown
    FROM (SELECT workbook_id, periodo, parent AS code, sum(taxpayers) AS taxpayers, sum(revenue) AS revenue,
                 if(count(*) > 1, sum(if(turn <= 2, c.hiding, least(c.hiding, shown))), 'inf'::DOUBLE) AS with_two,
                 sum(shown) AS with_none, 1 + sum(if(turn = 1, c.hiding, least(c.hiding, shown))) AS hiding
          FROM children_{level} c GROUP BY workbook_id, periodo, parent)),"""


def _suppression_decisions_sql(level: int) -> str:
    return f"""
decided_{level} AS (
    SELECT c.*, (p.hidden OR p.hides_two) AND (c.hiding < c.shown OR c.turn <= if(p.hidden, 1, 2)) AS hidden
    FROM children_{level} c JOIN decided_{level - 1} p USING (workbook_id, periodo) WHERE c.parent = p.code)"""


REVENUE_DISCLOSURE_CONTROL = f"""
WITH leaves AS (
    SELECT workbook_id, periodo, if(regexp_full_match(subclasse, '[0-9]{{7}}'), subclasse, 'other') AS code,
           coalesce(max(qtd_contribuintes), 0) AS taxpayers, coalesce(sum(valor_total), 0) AS revenue,
           0::DOUBLE AS shown, 1::DOUBLE AS hiding
    FROM ({REVENUE_BY_ACTIVITY}) SEMI JOIN {CURRENT_WORKBOOKS} USING (workbook_id)
    WHERE periodo IS NOT NULL GROUP BY ALL),
nodes_4 AS (FROM leaves WHERE code <> 'other'),
{"".join(map(_suppression_costs_sql, (4, 3, 2, 1), ("code[:5]", "code[:3]", "code[:2]", "'total'")))}
decided_0 AS (SELECT *, taxpayers < 3 AS hidden FROM nodes_0), {",".join(map(_suppression_decisions_sql, (1, 2, 3, 4)))}
SELECT workbook_id, periodo, code, TRY_CAST(taxpayers AS BIGINT) AS taxpayers, hidden,
       if(hidden, NULL, revenue)::DECIMAL(28,2) AS revenue
FROM ({" UNION ALL BY NAME ".join(f"FROM decided_{level}" for level in range(5))})
"""
