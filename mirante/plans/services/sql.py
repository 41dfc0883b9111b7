"""DuckDB SQL equivalents of the services jobs."""

from mirante.functions.sql import (
    month_start_sql,
    money,
    date_to_month_sql,
    replaced,
    is_valid_month_sql,
)
from mirante.plans.services.index import VARIABLE_RULES

SERIES_KEY = "territorio_codigo, variavel_codigo, tipo_codigo"


def _field_by_label_sql(label: str) -> str:
    return f"element[map_keys(legend)[list_position(map_values(legend), '{label}')]]"


SERVICES_INDEX = f"""
SELECT response_id, element_no,
       coalesce({_field_by_label_sql("Unidade da Federação (Código)")}, {_field_by_label_sql("Brasil (Código)")}) AS territorio_codigo,
       coalesce({_field_by_label_sql("Unidade da Federação")}, {_field_by_label_sql("Brasil")}) AS territorio,
       TRY_CAST({_field_by_label_sql("Mês (Código)")} AS INT) AS mes,
       TRY_CAST({_field_by_label_sql("Variável (Código)")} AS INT) AS variavel_codigo,
       {replaced(_field_by_label_sql("Variável"), VARIABLE_RULES)} AS variavel,
       TRY_CAST({_field_by_label_sql("Tipos de índice (Código)")} AS INT) AS tipo_codigo,
       {_field_by_label_sql("Tipos de índice")} AS tipo_indice, {_field_by_label_sql("Valor")} AS valor
FROM (SELECT response_id, elements[1] AS legend, unnest(elements) AS element,
             (generate_subscripts(elements, 1) - 1)::INT AS element_no
      FROM (SELECT response_id, TRY_CAST(TRY_CAST(body AS JSON) AS MAP(VARCHAR, VARCHAR)[]) AS elements
            FROM survey_responses WHERE table_code = 8694 AND territorial_level IN (1, 3)))
WHERE element_no > 0 AND variavel_codigo BETWEEN 11623 AND 11626 AND tipo_codigo IN (56727, 56728)
  AND mes BETWEEN 201501 AND 202406 AND {is_valid_month_sql(_field_by_label_sql("Mês (Código)"))}
"""

OBSERVATIONS_SUBQUERY = f"""(
SELECT s.* REPLACE ({money("valor")} AS valor), fetched_at
FROM ({SERVICES_INDEX}) s JOIN survey_responses USING (response_id) WHERE territorio_codigo IS NOT NULL)"""

SERVICES_DISTINCT_LABELS = f"""
SELECT field, label, count(*) AS observations, count(DISTINCT territorio_codigo) AS territories
FROM ({SERVICES_INDEX}) UNPIVOT INCLUDE NULLS (label FOR field IN (variavel, tipo_indice)) GROUP BY ALL
"""

SERVICES_INDEX_UPSERT = f"""
SELECT {SERIES_KEY}, mes, territorio, valor, response_id, fetched_at FROM {OBSERVATIONS_SUBQUERY}
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}, mes ORDER BY fetched_at DESC, response_id DESC, element_no DESC) = 1
"""

SERVICES_REVISIONS = f"""
SELECT {SERIES_KEY}, mes, row_number() OVER (PARTITION BY {SERIES_KEY}, mes ORDER BY turn)::INT AS revision_no, response_id,
       old_valor, valor AS new_valor, (valor::DECIMAL(19,2) - old_valor)::DECIMAL(19,2) AS change
FROM (SELECT *, lag(valor) OVER fetches AS old_valor, row_number() OVER fetches AS turn
      FROM {OBSERVATIONS_SUBQUERY} WHERE valor IS NOT NULL
      WINDOW fetches AS (PARTITION BY {SERIES_KEY}, mes ORDER BY fetched_at, response_id, element_no))
WHERE valor <> old_valor
"""

SERVICES_SERIES_GAPS = f"""
WITH fetches AS {OBSERVATIONS_SUBQUERY},
grid AS (SELECT *, unnest(generate_series(DATE '2015-01-01', DATE '2024-06-01', INTERVAL 1 MONTH)) AS data
         FROM (SELECT DISTINCT {SERIES_KEY} FROM fetches)),
uncovered AS (SELECT *, data - to_months(row_number() OVER (PARTITION BY {SERIES_KEY} ORDER BY data)::INT) AS run
              FROM (SELECT *, {date_to_month_sql("data")} AS mes FROM grid)
              ANTI JOIN (FROM fetches WHERE valor IS NOT NULL) USING ({SERIES_KEY}, mes))
SELECT {SERIES_KEY}, min(mes) AS first_month, max(mes) AS last_month, count(*)::INT AS month_count
FROM uncovered GROUP BY {SERIES_KEY}, run
"""

SERVICES_STATE_VS_NATIONAL = f"""
WITH latest AS (SELECT * FROM ({SERVICES_INDEX_UPSERT}) WHERE valor IS NOT NULL)
SELECT s.territorio_codigo, variavel_codigo, tipo_codigo, mes, s.valor, n.valor AS "national",
       (s.valor::DECIMAL(19,2) - n.valor)::DECIMAL(19,2) AS gap,
       rank() OVER (PARTITION BY variavel_codigo, tipo_codigo, mes ORDER BY s.valor DESC)::INT AS place,
       count(*) OVER (PARTITION BY variavel_codigo, tipo_codigo, mes)::INT AS states
FROM (FROM latest WHERE territorio_codigo <> '1') s
LEFT JOIN (FROM latest WHERE territorio_codigo = '1') n USING (variavel_codigo, tipo_codigo, mes)
"""

SERVICES_CHAINED_INDEX = f"""
WITH rates AS (
    SELECT *, {month_start_sql("mes")}
              - to_months(row_number() OVER (PARTITION BY territorio_codigo, tipo_codigo ORDER BY mes)::INT) AS run
    FROM ({SERVICES_INDEX_UPSERT}) WHERE variavel_codigo = 11623 AND valor > -100),
levels AS (SELECT territorio_codigo, tipo_codigo, mes, min(mes) OVER so_far AS chain_start,
                  100 * product(1 + valor::DOUBLE / 100) OVER so_far AS index_level
           FROM rates WINDOW so_far AS (PARTITION BY territorio_codigo, tipo_codigo, run ORDER BY mes))
SELECT *, index_level / greatest(100, max(index_level) OVER (
              PARTITION BY territorio_codigo, tipo_codigo, chain_start ORDER BY mes)) AS share_of_peak
FROM levels
"""
