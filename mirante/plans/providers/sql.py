"""DuckDB SQL equivalents of the provider jobs."""

from mirante.functions.sql import (
    WHITESPACE_CHARS,
    decode_labels_sql,
    replaced,
    title_case_sql,
    replace_words_sql,
)
from mirante.plans.providers.cleaning import (
    CATEGORY_WORDS,
    GUIDE_CATEGORY,
    TOWN_ALIASES,
    TRADE_NAME_WORDS,
)

IS_GUIDE = f"member_name = '{GUIDE_CATEGORY}.xlsx'"

TITLE_CASED_ROWS = rf"""(
SELECT *, regexp_replace({title_case_sql("nome_fantasia")}, '[{WHITESPACE_CHARS}]\p{{Nd}}+', '', 'g') AS titled_name,
       {title_case_sql("stem")} AS titled_category, {title_case_sql("endereco")} AS titled_address
FROM (SELECT *, regexp_replace(member_name, '\.xlsx$', '') AS stem FROM provider_rows))"""

APPEARANCES = """(
SELECT * FROM provider_rows WHERE certificado IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY certificado, edition ORDER BY row_id DESC) = 1)"""

PROVIDER_REGISTRY = f"""
SELECT row_id, codibge, edition,
       if({IS_GUIDE}, '', {replace_words_sql("titled_name", TRADE_NAME_WORDS)}) AS nome_fantasia,
       situacao_cadastral, nome_mun AS municipio, if({IS_GUIDE}, '', titled_address) AS endereco,
       if({IS_GUIDE}, '', telefone) AS telefone, if({IS_GUIDE}, '', lower(email)) AS email,
       if({IS_GUIDE}, '', website) AS website,
       {replace_words_sql("titled_category", CATEGORY_WORDS)} AS categoria,
       '2024/07/31' AS data_atualizacao, 1 AS valor, regiao_turistica
FROM {TITLE_CASED_ROWS} p JOIN municipalities ON nome_mun = {decode_labels_sql("p.municipio", TOWN_ALIASES, "p.municipio")}
"""

PROVIDER_NAMES_LITERAL_RULES = f"""
SELECT row_id, {replaced("titled_name", TRADE_NAME_WORDS)} AS nome_fantasia,
       {replaced("titled_category", CATEGORY_WORDS)} AS categoria,
       {replaced("municipio", TOWN_ALIASES.items())} AS municipio
FROM {TITLE_CASED_ROWS}
"""

PROVIDER_COUNTS_ROLLUP = f"""
SELECT edition, (3 - grouping(regiao_turistica) - grouping(codibge) - grouping(categoria))::INT AS depth,
       regiao_turistica, codibge, categoria, sum(valor)::BIGINT AS entries, count(DISTINCT certificado) AS providers
FROM ({PROVIDER_REGISTRY}) JOIN (SELECT row_id, certificado FROM provider_rows) USING (row_id)
GROUP BY edition, ROLLUP (regiao_turistica, codibge, categoria)
"""

PROVIDER_TEXT_EXPORT = """
SELECT row_id, edition, nullif(member_name, '') AS member_name, certificado, nullif(nome_fantasia, '') AS nome_fantasia,
       nullif(situacao_cadastral, '') AS situacao_cadastral, nullif(municipio, '') AS municipio,
       nullif(endereco, '') AS endereco, nullif(telefone, '') AS telefone, nullif(email, '') AS email,
       nullif(website, '') AS website
FROM provider_rows
"""

PROVIDER_CURRENT_UPSERT = """
SELECT certificado, row_id, edition, member_name, situacao_cadastral, municipio,
       min(edition) OVER (PARTITION BY certificado) AS first_edition, edition = max(edition) OVER () AS listed
FROM provider_rows
QUALIFY certificado IS NOT NULL AND row_number() OVER (PARTITION BY certificado ORDER BY edition DESC, row_id DESC) = 1
"""

PROVIDER_HISTORY = f"""
SELECT certificado, row_number() OVER timeline::INT AS version, member_name, situacao_cadastral, municipio,
       valid_from, lead(valid_from) OVER timeline AS valid_to, last_seen
FROM (SELECT certificado, member_name, situacao_cadastral, municipio,
             min(edition) AS valid_from, max(edition) AS last_seen
      FROM (SELECT *, row_number() OVER (PARTITION BY certificado ORDER BY edition) - row_number() OVER (
                      PARTITION BY certificado, member_name, situacao_cadastral, municipio ORDER BY edition) AS run
            FROM {APPEARANCES})
      GROUP BY certificado, member_name, situacao_cadastral, municipio, run)
WINDOW timeline AS (PARTITION BY certificado ORDER BY valid_from)
"""

PROVIDER_EDITION_CHANGES = f"""
WITH grid AS (SELECT certificado, unnest((SELECT list(DISTINCT edition) FROM provider_rows)) AS edition
              FROM (SELECT DISTINCT certificado FROM provider_rows)),
compared AS (
    SELECT certificado, edition, row_id IS NOT NULL AS present, lag(row_id IS NOT NULL) OVER timeline AS was_present,
           count(row_id) OVER timeline AS times_seen,
           lag(situacao_cadastral) OVER timeline AS old_status, situacao_cadastral AS new_status
    FROM grid LEFT JOIN {APPEARANCES} USING (certificado, edition)
    WINDOW timeline AS (PARTITION BY certificado ORDER BY edition))
SELECT edition, certificado,
       CASE WHEN present AND NOT was_present THEN if(times_seen = 1, 'entered', 'returned')
            WHEN was_present AND NOT present THEN 'left'
            WHEN was_present AND old_status IS DISTINCT FROM new_status THEN 'status' END AS change,
       old_status, new_status
FROM compared WHERE change IS NOT NULL
"""

PROVIDER_SURVIVAL = f"""
WITH seen AS {APPEARANCES},
starts AS (SELECT certificado, min(edition) AS cohort, arg_min(member_name, edition) AS member_name
           FROM seen GROUP BY 1)
SELECT cohort, s.member_name, e.edition, count(*) AS cohort_size, count(seen.row_id) AS present,
       count(seen.row_id) / count(*) AS rate
FROM starts s JOIN (SELECT DISTINCT edition FROM provider_rows) e ON e.edition >= cohort
LEFT JOIN seen ON seen.certificado = s.certificado AND seen.edition = e.edition
GROUP BY ALL
"""

PLACE_NAME_SUGGESTIONS = """
WITH unmatched AS (
    SELECT municipio, count(*) AS provider_count, trim(upper(strip_accents(municipio)), ' ') AS plain FROM provider_rows
    WHERE municipio IS NOT NULL AND municipio NOT IN (SELECT nome_mun FROM municipalities) GROUP BY municipio),
listed AS (SELECT *, trim(upper(strip_accents(nome_mun)), ' ') AS plain FROM municipalities)
SELECT municipio, provider_count, codibge, nome_mun, levenshtein(u.plain, l.plain)::INT AS distance
FROM unmatched u LEFT JOIN listed l ON levenshtein(u.plain, l.plain) <= 2
QUALIFY row_number() OVER (PARTITION BY municipio ORDER BY distance, codibge) = 1
"""

SIMILAR_PROVIDER_NAMES = f"""
WITH latest AS (
    SELECT *, regexp_replace(lower(strip_accents(nome_fantasia)), '[^a-z0-9]', '', 'g') AS plain FROM {APPEARANCES}
    QUALIFY edition = max(edition) OVER (PARTITION BY certificado)),
names AS (SELECT certificado, municipio, list_distinct([plain[i:i + 2] FOR i IN range(1, length(plain) - 1)]) AS grams
          FROM latest WHERE NOT {IS_GUIDE} AND length(plain) >= 3)
SELECT a.certificado AS certificado_a, b.certificado AS certificado_b, municipio,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM names a JOIN names b USING (municipio) WHERE a.certificado < b.certificado AND similarity >= 0.7
"""

PROVIDER_BUSINESS_GROUPS = f"""
WITH RECURSIVE public AS (SELECT * FROM provider_rows WHERE certificado IS NOT NULL AND NOT {IS_GUIDE}),
contacts AS (
    SELECT certificado, regexp_replace(telefone, '[^0-9]', '', 'g') AS contact FROM public WHERE length(contact) >= 10
    UNION SELECT certificado, lower(trim(email, ' ')) FROM public WHERE contains(email, '@')),
links AS (SELECT DISTINCT unnest([certificado, hub]) AS a, unnest([hub, certificado]) AS b
          FROM (SELECT certificado, min(certificado) OVER (PARTITION BY contact) AS hub FROM contacts)),
reached(certificado, origin) AS (
    SELECT DISTINCT certificado, certificado FROM public
    UNION SELECT b, origin FROM reached JOIN links ON a = certificado WHERE origin < b)
SELECT certificado, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY certificado
"""
