"""DuckDB SQL reference implementations of the activity jobs."""

from mirante.functions.sql import sentence_case_sql


def _ancestor_join_sql(level: str) -> str:
    return f"""ASOF LEFT JOIN (SELECT row_no, {level} AS code, {sentence_case_sql("denominacao")} AS name
                FROM activity_outline WHERE {level} IS NOT NULL) {level}_row ON leaf.row_no >= {level}_row.row_no"""


ACTIVITY_HIERARCHY = f"""
SELECT secao_row.code AS secao, secao_row.name AS secao_nome,
       divisao_row.code AS divisao, divisao_row.name AS divisao_nome,
       grupo_row.code AS grupo, grupo_row.name AS grupo_nome,
       classe_row.code AS classe, classe_row.name AS classe_nome,
       leaf.code AS subclasse, denominacao_row.name AS subclasse_nome
FROM (SELECT regexp_replace(subclasse, '[-/]', '', 'g') AS code, min(row_no) AS row_no
      FROM activity_outline WHERE subclasse IS NOT NULL GROUP BY 1) leaf
{_ancestor_join_sql("secao")} {_ancestor_join_sql("divisao")} {_ancestor_join_sql("grupo")} {_ancestor_join_sql("classe")} {_ancestor_join_sql("denominacao")}
"""

TOURISM_GROUPS = "SELECT codigo, arg_min(atividade, row_no) AS atividade FROM tourism_activities GROUP BY codigo"
