"""DuckDB SQL reference implementations of the cross-domain dashboard jobs."""

from mirante.functions.sql import (
    month_start_sql,
    date_to_month_sql,
    number,
    is_valid_month_sql,
)
from mirante.plans.employment.sql import MOVEMENTS
from mirante.plans.providers.sql import PROVIDER_REGISTRY
from mirante.plans.revenue.sql import (
    CURRENT_TOWN_REVENUE,
    CURRENT_WORKBOOKS,
    REVENUE_BY_ACTIVITY,
    REVENUE_BY_MUNICIPALITY,
    REVENUE_BY_TAX,
)
from mirante.plans.services.sql import SERVICES_INDEX, SERVICES_INDEX_UPSERT
from mirante.plans.wellbeing.sql import WELLBEING_BY_REGION

DASHBOARD_REFRESH = f"""
SELECT 1 AS step, 'provider_registry' AS job, count(*) AS records FROM ({PROVIDER_REGISTRY})
UNION ALL SELECT 2, 'revenue_by_activity', count(*) FROM ({REVENUE_BY_ACTIVITY})
UNION ALL SELECT 3, 'revenue_by_municipality', count(*) FROM ({REVENUE_BY_MUNICIPALITY})
UNION ALL SELECT 4, 'revenue_by_tax', count(*) FROM ({REVENUE_BY_TAX}) WHERE column_no = 1
UNION ALL SELECT 5, 'wellbeing_by_region', count(*) FROM ({WELLBEING_BY_REGION})
UNION ALL SELECT 6, 'services_index', count(*) FROM ({SERVICES_INDEX})
"""

DASHBOARD_STAR_SCHEMA = f"""
WITH facts(fact, town, code, period, measure) AS (
    SELECT 'jobs', codibge, activity, competenciamov::VARCHAR, sign FROM {MOVEMENTS}
    UNION ALL SELECT 'providers', codibge, NULL, strftime(edition, '%Y%m'), valor FROM ({PROVIDER_REGISTRY})
    UNION ALL SELECT 'town_revenue', codibge, NULL, ano_mes, valor FROM {CURRENT_TOWN_REVENUE}
    UNION ALL SELECT 'activity_revenue', NULL, subclasse, periodo, valor_total
              FROM ({REVENUE_BY_ACTIVITY}) SEMI JOIN {CURRENT_WORKBOOKS} USING (workbook_id)),
towns AS (SELECT codibge, row_number() OVER (ORDER BY codibge) AS town_no FROM municipalities),
activities AS (SELECT subclasse, row_number() OVER (ORDER BY subclasse) AS activity_no
               FROM (SELECT subclasse FROM activity_subclasses UNION SELECT code FROM facts)
               WHERE regexp_full_match(subclasse, '[0-9]{{7}}')),
days AS (SELECT {month_start_sql("period")} AS day FROM facts WHERE {is_valid_month_sql("period")}),
months AS (SELECT {date_to_month_sql("day")} AS mes, row_number() OVER (ORDER BY day) AS month_no
           FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 MONTH)) AS day FROM days))
SELECT fact, if(fact = 'activity_revenue', -1, coalesce(town_no, 0))::INT AS town_key,
       if(fact IN ('providers', 'town_revenue'), -1, coalesce(activity_no, 0))::INT AS activity_key,
       coalesce(month_no, 0)::INT AS month_key, codibge, subclasse, mes, count(*) AS records,
       coalesce(sum(measure), 0)::DECIMAL(28,2) AS amount
FROM facts LEFT JOIN towns ON town = codibge LEFT JOIN activities ON code = subclasse
LEFT JOIN months ON period = mes::VARCHAR GROUP BY ALL
"""

MUNICIPALITY_SCORECARD = f"""
SELECT codibge, nome_mun, regiao_turistica, coalesce(saldo, 0)::BIGINT AS saldo,
       coalesce(tourism_saldo, 0)::BIGINT AS tourism_saldo, coalesce(providers, 0) AS providers,
       coalesce(revenue, 0)::DECIMAL(28,2) AS revenue, wellbeing
FROM municipalities
LEFT JOIN (SELECT codibge, sum(sign) AS saldo, sum(sign) FILTER (atividade IS NOT NULL) AS tourism_saldo
           FROM {MOVEMENTS} GROUP BY codibge) USING (codibge)
LEFT JOIN (SELECT codibge, count(*) AS providers FROM ({PROVIDER_REGISTRY})
           WHERE edition = (SELECT max(edition) FROM provider_rows) GROUP BY codibge) USING (codibge)
LEFT JOIN (SELECT codibge, sum(valor) AS revenue FROM {CURRENT_TOWN_REVENUE} GROUP BY codibge) USING (codibge)
LEFT JOIN (SELECT codibge, avg({number("valor")}) AS wellbeing FROM wellbeing_indicators GROUP BY codibge, ano
           HAVING wellbeing IS NOT NULL QUALIFY ano = max(ano) OVER (PARTITION BY codibge)) USING (codibge)
"""

JOBS_SERVICES_CORRELATION = f"""
SELECT uf, lag_months, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND count(DISTINCT valor) > 1 AND count(DISTINCT saldo) > 1
            THEN corr(valor, saldo) END AS correlation
FROM (SELECT uf, valor, saldo, date_diff('month', {month_start_sql("mes")}, data)::INT AS lag_months
      FROM (SELECT uf, data, sum(sign) AS saldo FROM {MOVEMENTS} WHERE atividade IS NOT NULL GROUP BY ALL)
      JOIN ({SERVICES_INDEX_UPSERT}) ON territorio_codigo = uf::VARCHAR
      WHERE variavel_codigo = 11624 AND tipo_codigo = 56728 AND valor IS NOT NULL)
WHERE lag_months BETWEEN 0 AND 3 GROUP BY uf, lag_months
"""

LOOKUP_LOSSES = f"""
WITH m AS {MOVEMENTS},
tried AS (
    SELECT 'town' AS lookup, municipio::VARCHAR AS lost_key,
           municipio IN (SELECT cdibge6d FROM municipalities) AS listed FROM m
    UNION ALL SELECT 'occupation', cbo2002ocupacao::VARCHAR, cbo2002ocupacao IN (SELECT codigo FROM occupations) FROM m
    UNION ALL SELECT 'movement_type', tipomovimentacao::VARCHAR,
                     tipomovimentacao IN (SELECT codigo FROM movement_types) FROM m
    UNION ALL SELECT 'activity', activity, activity IN (SELECT subclasse FROM activity_subclasses) FROM m
    UNION ALL SELECT 'wellbeing_town', codibge::VARCHAR, codibge IN (SELECT codibge FROM municipalities)
              FROM wellbeing_indicators)
SELECT lookup, lost_key, count(*) AS lost_rows, count(*) / sum(count(*)) OVER (PARTITION BY lookup) AS share
FROM tried GROUP BY lookup, lost_key, listed QUALIFY listed IS NOT TRUE
"""
