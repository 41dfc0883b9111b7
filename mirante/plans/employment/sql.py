"""DuckDB SQL equivalents of the employment jobs."""

from mirante.functions.sql import (
    bin_values_sql,
    decode_labels_sql,
    month_start_sql,
    format_literals,
    money,
    date_to_month_sql,
    number,
    pad_code_sql,
    is_valid_month_sql,
)
from mirante.plans.activities.sql import ACTIVITY_HIERARCHY, TOURISM_GROUPS
from mirante.plans.employment import codebooks
from mirante.plans.employment.ledger import SOURCE_HEADINGS
from mirante.sources.tables import MOVEMENT_COLUMNS

RECORD_COLUMNS = ", ".join(MOVEMENT_COLUMNS)


def _feed_tokens_sql(path_column: str) -> str:
    return f"list_filter(['MOV', 'FOR', 'EXC'], lambda feed: contains(split_part({path_column}, '/', -1), feed))"


# Date spine with every month from the first to the last in a table named "monthly".
ALL_MONTHS = "unnest((SELECT generate_series(min(data), max(data), INTERVAL 1 MONTH) FROM monthly))::DATE"

# Ledger rows with their raw columns and the derived columns shared by the queries below.
MOVEMENTS = f"""(
SELECT m.* EXCLUDE (feeds), feeds[1] AS tipo,
       CASE WHEN tipo <> 'EXC' THEN saldomovimentacao
            WHEN saldomovimentacao IN (1, -1) THEN -saldomovimentacao END AS signed,
       coalesce(signed, 0) AS sign,
       CASE WHEN tipo = 'EXC' THEN -1 ELSE 1 END AS weight,
       coalesce(tipomovimentacao IN (10, 20, 25, 35, 70, 97), false) AS hiring,
       coalesce(tipomovimentacao IN (31, 32, 33, 40, 43, 45, 50, 60, 80, 90, 98, 99), false) AS separation,
       {month_start_sql("competenciamov")} AS data, year(data)::INT AS ano,
       {money("salario")} AS wage, {number("idade", marks=".")} AS years, {number("horascontratuais")} AS weekly_hours,
       {pad_code_sql("subclasse")} AS activity, tourism.atividade, town.regiao_turistica, town.codibge, town.nome_mun
FROM (SELECT *, {_feed_tokens_sql("source_file")} AS feeds
      FROM job_movements WHERE source_file LIKE '%.txt') m
LEFT JOIN ({TOURISM_GROUPS}) tourism ON tourism.codigo = {pad_code_sql("subclasse")}
LEFT JOIN municipalities town ON town.cdibge6d = m.municipio
WHERE len(feeds) = 1)"""

HIRINGS = f"(SELECT * FROM {MOVEMENTS} WHERE hiring AND tipo <> 'EXC')"
DATED_WAGES = f"(SELECT * FROM {HIRINGS} WHERE wage > 0 AND ano IS NOT NULL)"
RELEASES = f"""(
SELECT *, {month_start_sql("competenciadec")} AS released, date_diff('month', data, released)::INT AS lag_months
FROM {MOVEMENTS} WHERE lag_months IS NOT NULL)"""

EMPLOYMENT_LEDGER = f"""
SELECT source_file, line_no, {RECORD_COLUMNS}, tipo FROM (SELECT * REPLACE (signed AS saldomovimentacao) FROM {MOVEMENTS})
"""

EMPLOYMENT_ENRICHED = f"""
SELECT source_file, line_no, tipo, signed AS saldomovimentacao, {decode_labels_sql("uf", codebooks.STATES)} AS uf,
       competenciamov AS competencia, data, wage AS salario,
       CASE WHEN hiring THEN 'Admissões' WHEN separation THEN 'Desligamentos' END AS movimentacao,
       {", ".join(f"{decode_labels_sql(name, labels)} AS {name}" for name, labels in codebooks.CODEBOOKS.items())},
       {bin_values_sql("years", codebooks.AGE_EDGES, codebooks.AGE_BANDS)} AS faixa_idade,
       {bin_values_sql("weekly_hours", codebooks.HOURS_EDGES, codebooks.HOURS_BANDS)} AS faixa_horas,
       t.descricao AS tipomovimentacao, o.descricao AS cbo, nome_mun, codibge,
       a.subclasse, a.descricao, a.setor, 1 AS vinculos
FROM {MOVEMENTS} m
LEFT JOIN movement_types t ON t.codigo = m.tipomovimentacao
LEFT JOIN occupations o ON o.codigo = m.cbo2002ocupacao
LEFT JOIN activity_subclasses a ON a.subclasse = m.activity
"""

EMPLOYMENT_STATE_EXTRACT = f"""
SELECT source_file, line_no, tipo, data, municipio, activity AS subclasse, signed AS saldomovimentacao,
       years AS idade, weekly_hours AS horascontratuais, wage AS salario
FROM {MOVEMENTS} WHERE uf = 52
"""

CANCELLATION_PAIRING = f"""
WITH queued AS (
    SELECT *, to_json(row({RECORD_COLUMNS}))::VARCHAR AS record,
           row_number() OVER (PARTITION BY {RECORD_COLUMNS}, tipo = 'EXC' ORDER BY received_at, source_file, line_no) AS turn
    FROM {MOVEMENTS})
SELECT c.source_file, c.line_no, c.competenciamov, o.source_file AS original_file, o.line_no AS original_line
FROM (FROM queued WHERE tipo = 'EXC') c LEFT JOIN (FROM queued WHERE tipo <> 'EXC') o USING (record, turn)
"""

MOVEMENT_QUARANTINE = f"""
WITH m AS {MOVEMENTS}
SELECT source_file, line_no, 'month' AS rule, competenciamov::VARCHAR AS bad_value FROM m WHERE data IS NULL
UNION ALL SELECT source_file, line_no, 'sign', saldomovimentacao::VARCHAR FROM m
          WHERE coalesce(saldomovimentacao, 0) NOT IN (1, -1)
UNION ALL SELECT source_file, line_no, 'type', tipomovimentacao::VARCHAR FROM m WHERE NOT hiring AND NOT separation
UNION ALL SELECT source_file, line_no, 'direction', tipomovimentacao::VARCHAR FROM m
          WHERE hiring AND saldomovimentacao = -1 OR separation AND saldomovimentacao = 1
UNION ALL SELECT source_file, line_no, 'wage', salario FROM m WHERE salario <> '' AND wage IS NULL
"""

DUPLICATE_DELIVERIES = f"""
SELECT source_file, first(source_file) OVER (PARTITION BY content ORDER BY received, source_file) AS original_file,
       records
FROM (SELECT source_file, min(received_at) AS received, count(*) AS records,
             list_sort(list(to_json(row({RECORD_COLUMNS}))::VARCHAR)) AS content
      FROM job_movements GROUP BY source_file)
QUALIFY source_file <> original_file
"""

MOVEMENT_COLUMN_PROFILE = f"""
SELECT tipo, column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count, first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT tipo, column_name, value, count(*) AS n
      FROM (SELECT tipo, {", ".join(f"{name}::VARCHAR AS {name}" for name in MOVEMENT_COLUMNS)} FROM {MOVEMENTS})
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({RECORD_COLUMNS})) GROUP BY ALL)
GROUP BY tipo, column_name
"""

DISTINCT_WAGES = f"""
SELECT wage AS salario, count(*) AS movements, count(DISTINCT m.salario) AS spellings FROM {MOVEMENTS} m GROUP BY wage
"""

UNKNOWN_MOVEMENT_CODES = f"WITH m AS {MOVEMENTS} " + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {name} AS code, count(*) AS movements,
       min(competenciadec) FILTER ({is_valid_month_sql("competenciadec")}) AS first_release,
       max(competenciadec) FILTER ({is_valid_month_sql("competenciadec")}) AS last_release
FROM m WHERE {name} NOT IN ({format_literals(labels)}) GROUP BY {name}
""" for name, labels in {"uf": codebooks.STATES, **codebooks.CODEBOOKS}.items())

EMPLOYMENT_RELEASE_CHECK = f"""
WITH monthly AS (SELECT tipo, {month_start_sql("competenciadec")} AS data, count(*) AS total
                 FROM {MOVEMENTS} WHERE {is_valid_month_sql("competenciadec")} GROUP BY 1, 2),
grid AS (SELECT tipo, {ALL_MONTHS} AS data FROM (VALUES ('MOV'), ('FOR'), ('EXC')) feeds(tipo))
SELECT tipo, {date_to_month_sql("data")} AS competenciadec, coalesce(total, 0) AS movements,
       avg(total) OVER (PARTITION BY tipo ORDER BY data ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS usual,
       CASE WHEN total IS NULL THEN 'missing' WHEN total * 1.5 < usual THEN 'low'
            WHEN total > usual * 1.5 THEN 'high' ELSE 'ok' END AS status
FROM grid LEFT JOIN monthly USING (tipo, data)
"""

NET_JOBS_BY_REGION_MONTH = f"""
SELECT regiao_turistica, competenciamov, sum(weight * hiring::INT)::BIGINT AS admissoes,
       sum(weight * separation::INT)::BIGINT AS desligamentos, sum(sign)::BIGINT AS saldo
FROM {MOVEMENTS} GROUP BY ALL
"""

TOURISM_JOBS_BY_GROUP = f"""
SELECT atividade, municipio, competenciamov, sum(weight * hiring::INT)::BIGINT AS admissoes, sum(sign)::BIGINT AS saldo
FROM {MOVEMENTS} WHERE atividade IS NOT NULL GROUP BY ALL
"""

WORKFORCE_PROFILE_CUBE = f"""
SELECT grouping(uf, sexo, graudeinstrucao, age_band)::INT AS summed_over, uf, sexo, graudeinstrucao, age_band,
       sum(weight)::BIGINT AS movements, sum(sign)::BIGINT AS saldo
FROM (SELECT *, {bin_values_sql("years", codebooks.AGE_EDGES, range(1, 8))} AS age_band FROM {MOVEMENTS})
GROUP BY CUBE (uf, sexo, graudeinstrucao, age_band) HAVING count(*) > 0
"""

ACTIVITY_TREE_BALANCE = f"""
SELECT ano, level, code, sum(weight)::BIGINT AS movements, sum(sign)::BIGINT AS saldo
FROM (SELECT ano, weight, sign, h.secao, h.divisao, h.grupo, h.classe, h.subclasse
      FROM {MOVEMENTS} m LEFT JOIN ({ACTIVITY_HIERARCHY}) h ON h.subclasse = m.activity WHERE ano IS NOT NULL)
UNPIVOT INCLUDE NULLS (code FOR level IN (secao, divisao, grupo, classe, subclasse))
GROUP BY ALL
"""

CUMULATIVE_JOB_BALANCE = f"""
WITH monthly AS (SELECT municipio, data, sum(sign)::BIGINT AS total FROM {MOVEMENTS}
                 WHERE municipio IS NOT NULL AND data IS NOT NULL GROUP BY ALL),
grid AS (SELECT municipio, {ALL_MONTHS} AS data FROM (SELECT DISTINCT municipio FROM monthly))
SELECT municipio, {date_to_month_sql("data")} AS competenciamov, saldo,
       sum(saldo) OVER (PARTITION BY municipio ORDER BY data)::BIGINT AS running,
       sum(saldo) OVER (PARTITION BY municipio, year(data) ORDER BY data)::BIGINT AS year_to_date,
       sum(saldo) OVER (PARTITION BY municipio ORDER BY data ROWS 11 PRECEDING)::BIGINT AS last_12,
       lag(saldo, 12) OVER (PARTITION BY municipio ORDER BY data) AS year_before
FROM (SELECT municipio, data, coalesce(total, 0) AS saldo FROM grid LEFT JOIN monthly USING (municipio, data))
"""

BALANCE_BY_RELEASE = f"""
SELECT uf, competenciamov, competenciadec, lag_months, sum(sign * (tipo = 'MOV')::INT)::BIGINT AS on_time,
       sum(sign * (tipo = 'FOR')::INT)::BIGINT AS late, sum(sign * (tipo = 'EXC')::INT)::BIGINT AS cancelled,
       sum(sum(sign)) OVER (PARTITION BY uf, competenciamov ORDER BY competenciadec)::BIGINT AS published
FROM {RELEASES} GROUP BY uf, competenciamov, competenciadec, lag_months
"""

HIRING_WAGE_PERCENTILES = f"""
SELECT municipio, ano, atividade IS NOT NULL AS tourism, count(*) AS hirings, avg(wage) AS mean_wage,
       quantile_cont(wage::DOUBLE, 0.1) AS p10, quantile_cont(wage::DOUBLE, 0.5) AS p50,
       quantile_cont(wage::DOUBLE, 0.9) AS p90
FROM {DATED_WAGES} GROUP BY ALL
"""

WAGE_OUTLIERS = f"""
WITH paid AS {DATED_WAGES},
norms AS (SELECT cbo2002ocupacao, ano, list_sort(list(wage))[(count(*) + 1) // 2] AS median_wage
          FROM paid GROUP BY cbo2002ocupacao, ano)
SELECT source_file, line_no, cbo2002ocupacao, ano, wage AS salario, median_wage,
       CASE WHEN wage > median_wage::DECIMAL(28,2) * 10 THEN 'high'
            WHEN wage::DECIMAL(28,2) * 10 < median_wage THEN 'low' END AS side
FROM paid JOIN norms USING (cbo2002ocupacao, ano) WHERE side IS NOT NULL
"""

WAGE_GAP_BY_SEX = f"""
SELECT uf, ano, count(*) FILTER (sexo = 3) AS women, count(*) FILTER (sexo = 1) AS men,
       avg(wage) FILTER (sexo = 3) / avg(wage) FILTER (sexo = 1) AS raw_ratio,
       (sum(wage) FILTER (comparable))::DOUBLE / sum(mens_mean) FILTER (comparable) AS like_for_like_ratio
FROM (SELECT *, avg(wage) FILTER (sexo = 1) OVER (PARTITION BY uf, ano, cbo2002ocupacao) AS mens_mean,
             sexo = 3 AND cbo2002ocupacao IS NOT NULL AND mens_mean IS NOT NULL AS comparable
      FROM {DATED_WAGES})
GROUP BY uf, ano HAVING women > 0 AND men > 0
"""

TOURISM_WAGE_PRESSURE = f"""
SELECT atividade, competenciamov, median(wage::DOUBLE) FILTER (hiring) AS hiring_wage,
       median(wage::DOUBLE) FILTER (separation) AS leaving_wage, hiring_wage / leaving_wage AS pressure
FROM {MOVEMENTS} WHERE tipo <> 'EXC' AND data IS NOT NULL AND wage > 0 AND (hiring OR separation)
GROUP BY atividade, competenciamov
"""

TOP_OCCUPATIONS_BY_REGION = f"""
SELECT regiao_turistica, ano,
       row_number() OVER (PARTITION BY regiao_turistica, ano ORDER BY admissoes DESC, cbo2002ocupacao)::INT AS place,
       cbo2002ocupacao, descricao AS cbo, admissoes
FROM (SELECT regiao_turistica, ano, cbo2002ocupacao, sum(weight)::BIGINT AS admissoes FROM {MOVEMENTS}
      WHERE hiring AND atividade IS NOT NULL GROUP BY ALL)
LEFT JOIN occupations ON codigo = cbo2002ocupacao
WHERE admissoes > 0 AND regiao_turistica IS NOT NULL AND ano IS NOT NULL AND cbo2002ocupacao IS NOT NULL
QUALIFY place <= 10
"""

TOURISM_LOCATION_QUOTIENT = f"""
SELECT uf, municipio, atividade, hirings, hirings / sum(hirings) OVER (PARTITION BY uf, municipio) AS local_share,
       local_share / (sum(hirings) OVER (PARTITION BY uf, atividade) / sum(hirings) OVER (PARTITION BY uf)) AS quotient
FROM (SELECT uf, municipio, atividade, count(*) AS hirings FROM {HIRINGS}
      WHERE uf IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL)
QUALIFY atividade IS NOT NULL
"""

TOURISM_SHIFT_SHARE = f"""
WITH cells AS (SELECT regiao_turistica, atividade, ano, month(data) AS mes, count(*) AS n FROM {HIRINGS}
               WHERE regiao_turistica IS NOT NULL AND atividade IS NOT NULL AND ano IS NOT NULL GROUP BY ALL),
compared AS (SELECT *, count(*) OVER (PARTITION BY ano) AS months
             FROM (SELECT ano, mes FROM cells INTERSECT SELECT ano + 1, mes FROM cells)),
paired AS (SELECT regiao_turistica, atividade, ano, months, coalesce(n, 0) AS now, coalesce(earlier, 0) AS before
           FROM cells FULL JOIN (SELECT regiao_turistica, atividade, ano + 1 AS ano, mes, n AS earlier FROM cells)
           USING (regiao_turistica, atividade, ano, mes) JOIN compared USING (ano, mes)),
expected AS (SELECT *, before * sum(now) OVER everyone / sum(before) OVER everyone AS like_all,
                    before * sum(now) OVER peers / greatest(sum(before) OVER peers, 1) AS like_peers
             FROM paired WINDOW everyone AS (PARTITION BY ano), peers AS (PARTITION BY ano, atividade))
SELECT regiao_turistica, ano, months, sum(now)::BIGINT AS hirings, sum(before)::BIGINT AS year_before,
       sum(like_all - before) AS overall, sum(like_peers - like_all) AS mix, sum(now - like_peers) AS "local"
FROM expected GROUP BY ALL
"""

FREQUENT_JOB_KINDS = f"""
SELECT activity AS subclasse, cbo2002ocupacao, count(*) AS hirings FROM {HIRINGS}
WHERE activity IS NOT NULL AND cbo2002ocupacao IS NOT NULL
GROUP BY activity, cbo2002ocupacao QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
"""

SIMILAR_MUNICIPALITIES = f"""
WITH profiles AS (
    SELECT municipio, activity, count(*) AS n, sqrt(sum(count(*) * count(*)) OVER (PARTITION BY municipio)) AS norm
    FROM {HIRINGS} WHERE municipio IS NOT NULL AND activity IS NOT NULL GROUP BY municipio, activity)
SELECT municipio, row_number() OVER (PARTITION BY municipio ORDER BY round(similarity, 9) DESC, peer)::INT AS place,
       peer, similarity
FROM (SELECT a.municipio, b.municipio AS peer, sum(a.n * b.n) / any_value(a.norm * b.norm) AS similarity
      FROM profiles a JOIN profiles b ON a.activity = b.activity AND a.municipio <> b.municipio GROUP BY 1, 2)
QUALIFY place <= 5
"""

TOURISM_SEASONALITY = f"""
WITH monthly AS (SELECT atividade, data, count(*) AS total FROM {HIRINGS}
                 WHERE atividade IS NOT NULL AND data IS NOT NULL GROUP BY ALL),
grid AS (SELECT atividade, {ALL_MONTHS} AS data FROM (SELECT DISTINCT atividade FROM monthly)),
spans AS (SELECT atividade, data,
                 list(coalesce(total, 0))
                     OVER (PARTITION BY atividade ORDER BY data ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) AS n
          FROM grid LEFT JOIN monthly USING (atividade, data))
SELECT atividade, month(data)::INT AS month_of_year, count(*)::INT AS year_count,
       avg(n[7] / ((list_sum(n) - n[1] / 2 - n[13] / 2) / 12)) AS factor
FROM spans WHERE len(n) = 13 AND list_sum(n) > 0 GROUP BY ALL
"""

LATE_REPORT_NOWCAST = f"""
WITH reports AS (SELECT uf, competenciamov, lag_months, date_diff('month', data, max(released) OVER ())::INT AS age
                 FROM {RELEASES} WHERE tipo <> 'EXC' AND lag_months BETWEEN 0 AND 12),
factors AS (
    SELECT k, count(*) FILTER (lag_months <= k + 1) / nullif(count(*) FILTER (lag_months <= k), 0) AS factor
    FROM range(12) steps(k) JOIN reports ON age > k GROUP BY k)
SELECT *, reported * coalesce((SELECT product(factor) FROM factors WHERE k >= age), 1) AS expected
FROM (SELECT uf, competenciamov, age, count(*) AS reported FROM reports GROUP BY ALL)
"""

# Employment landing files, split into their header and their non-empty data lines.
DELIVERED_FILES = rf"""(
SELECT file_path, {_feed_tokens_sql("file_path")} AS feeds,
       string_split(lines[1], ';') AS headings, list_filter(lines[2:], lambda line: line <> '') AS filled,
       len(list_intersect([{format_literals(SOURCE_HEADINGS.values())}], headings)) AS found,
       CASE WHEN file_path NOT LIKE '%.txt' OR len(feeds) = 0 THEN 'ignored' WHEN len(feeds) > 1 THEN 'ambiguous'
            WHEN octet_length(content) = 0 THEN 'empty' WHEN found < 22 THEN 'missing_columns' ELSE 'ok' END AS status
FROM (SELECT *, regexp_split_to_array(ltrim(try(decode(content)), chr(65279)), '\r?\n') AS lines
      FROM landing_files WHERE file_path LIKE 'employment/%'))"""

MOVEMENT_FILE_CHECK = f"""
SELECT file_path, status, if(opened, 22 - found, NULL)::INT AS missing_headings,
       if(opened, len(headings) - found, NULL)::INT AS extra_headings, if(opened, len(filled), NULL) AS data_lines,
       if(opened, len(list_filter(filled, lambda line: len(string_split(line, ';')) <> len(headings))), NULL)
           AS ragged_lines
FROM (SELECT *, status IN ('ok', 'missing_columns') AS opened FROM {DELIVERED_FILES})
"""


def _parse_field_sql(name: str) -> str:
    field_sql = f"nullif(nullif(nullif(fields[list_position(headings, '{SOURCE_HEADINGS[name]}')], ''), 'NA'), 'nan')"
    if MOVEMENT_COLUMNS[name] == "string":
        return f"{field_sql} AS {name}"
    return f"TRY_CAST(regexp_extract({field_sql}, '^ *[+-]?[0-9]+ *$') AS {MOVEMENT_COLUMNS[name]}) AS {name}"


def _rewrite_for_files(query: str) -> str:
    """Rewrite a query over ``job_movements`` to read from the valid landing files instead."""
    return f"""
WITH job_movements AS (
    SELECT file_path AS source_file, 0 AS line_no, {", ".join(map(_parse_field_sql, MOVEMENT_COLUMNS))}
    FROM (SELECT file_path, headings, string_split(unnest(filled), ';') AS fields
          FROM {DELIVERED_FILES} WHERE status = 'ok'))
SELECT source_file AS file_path, * EXCLUDE (source_file, line_no) FROM ({query})
"""


EMPLOYMENT_LEDGER_FROM_FILES = _rewrite_for_files(EMPLOYMENT_LEDGER)
EMPLOYMENT_ENRICHED_FROM_FILES = _rewrite_for_files(EMPLOYMENT_ENRICHED)

DELIVERY_BALANCE_PREVIEW = f"""
SELECT file_path, tipo, competenciamov, count(*) AS movements, coalesce(sum(saldomovimentacao), 0)::BIGINT AS saldo
FROM ({EMPLOYMENT_LEDGER_FROM_FILES}) WHERE uf = 52 GROUP BY ALL
"""
