"""DuckDB equivalents of the landing jobs that can be expressed in SQL, run against the landing file tables."""

from mirante.functions.sql import money, is_valid_month_sql

LANDING_INVENTORY = """
WITH files AS (
    SELECT string_split(file_path, '/') AS names, received_at, octet_length(content) AS size
    FROM (FROM landing_files UNION ALL FROM landing_extras ANTI JOIN landing_files USING (file_path)))
SELECT if(len(names) > 1, names[1], '') AS area, if('.' IN names[-1], split_part(names[-1], '.', -1), '') AS kind,
       strftime(received_at, '%Y%m')::INT AS arrival_month, count(*) AS files, sum(size)::BIGINT AS size_bytes,
       max(size) AS largest_bytes, count(*) FILTER (size = 0) AS empty_files,
       count(*) FILTER (list_has_any([name[1] FOR name IN names], ['.', '_'])) AS hidden_files
FROM files GROUP BY ALL
"""

SURVEY_FOLDER_CHECK = rf"""
WITH files AS (
    SELECT file_path, TRY(decode(content)) AS body,
           TRY_CAST(TRY_CAST(regexp_replace(body, '^\x{{FEFF}}', '') AS JSON) AS MAP(VARCHAR, VARCHAR)[]) AS items,
           regexp_extract(file_path, '/t(\d{{1,9}})_n(\d{{1,9}})_[^/]*$', ['code', 'level']) AS named
    FROM (FROM landing_files UNION ALL FROM landing_extras ANTI JOIN landing_files USING (file_path))
    WHERE file_path LIKE 'survey/%.json'),
judged AS (
    SELECT file_path, TRY_CAST(named.code AS INT) AS table_code, TRY_CAST(named.level AS INT) AS territorial_level,
           CASE WHEN table_code IS NULL THEN 'name lacks table or level' WHEN body IS NULL THEN 'not UTF-8'
                WHEN len(items) = 0 THEN 'no labels'
                WHEN items IS NULL OR list_count(items) < len(items) THEN 'not a JSON array of objects' END AS problem,
           items[1] AS legend, items[2:] AS data
    FROM files),
fields AS (
    SELECT file_path, element[map_keys(legend)[list_position(map_values(legend), 'Mês (Código)')]] AS mes,
           element[map_keys(legend)[list_position(map_values(legend), 'Valor')]] AS valor
    FROM (SELECT file_path, legend, unnest(data) AS element FROM judged WHERE problem IS NULL)),
measured AS (
    SELECT file_path, count({money("valor")}) AS numbers,
           min(TRY_CAST(mes AS INT)) FILTER ({is_valid_month_sql("mes")}) AS first_month,
           max(TRY_CAST(mes AS INT)) FILTER ({is_valid_month_sql("mes")}) AS last_month
    FROM fields GROUP BY ALL)
SELECT file_path, table_code, territorial_level, problem IS NULL AS is_sound, if(is_sound, len(data), NULL) AS elements,
       elements - coalesce(numbers, 0) AS withheld, first_month, last_month, problem
FROM judged LEFT JOIN measured USING (file_path)
"""
