"""DuckDB reference queries for each stream's expected output after it has processed the full input table."""

from mirante.plans.employment.sql import MOVEMENTS, RECORD_COLUMNS
from mirante.plans.providers.sql import APPEARANCES
from mirante.plans.services.sql import OBSERVATIONS_SUBQUERY, SERIES_KEY

STREAM_REGION_BALANCE = f"""
SELECT regiao_turistica, competenciamov, sum(sign)::BIGINT AS saldo,
       sum(sign * (atividade IS NOT NULL)::INT)::BIGINT AS tourism_saldo, max(received_at) AS last_received
FROM {MOVEMENTS} WHERE data IS NOT NULL GROUP BY ALL
"""

STREAM_ARRIVAL_WINDOWS = f"""
SELECT window_start, uf, count(*) AS movements, count(*) FILTER (tipo = 'FOR') AS late,
       count(*) FILTER (tipo = 'EXC') AS cancelled, min(competenciamov) FILTER (data IS NOT NULL) AS oldest_month
FROM (SELECT *, time_bucket(INTERVAL 7 DAY, received_at, TIMESTAMP '1970-01-01')
                - to_days(unnest([0, 7, 14, 21])) AS window_start
      FROM {MOVEMENTS})
GROUP BY ALL
"""

STREAM_OPEN_CANCELLATIONS = f"""
SELECT first(source_file ORDER BY received_at, source_file, line_no) FILTER (tipo = 'EXC') AS source_file,
       first(line_no ORDER BY received_at, source_file, line_no) FILTER (tipo = 'EXC') AS line_no,
       competenciamov, municipio, count(*) FILTER (tipo <> 'EXC') AS reported,
       count(*) FILTER (tipo = 'EXC') AS cancelled
FROM {MOVEMENTS} GROUP BY {RECORD_COLUMNS} HAVING cancelled > reported
"""

STREAM_PROVIDER_STATUS = f"""
SELECT certificado, edition, lag(status) OVER timeline AS old_status, status AS new_status,
       lag(edition) OVER timeline AS held_since
FROM (SELECT certificado, edition, status
      FROM (SELECT *, upper(trim(situacao_cadastral, ' ')) AS status FROM {APPEARANCES})
      QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY certificado ORDER BY edition))
WINDOW timeline AS (PARTITION BY certificado ORDER BY edition) QUALIFY held_since IS NOT NULL
"""

STREAM_SERVICES_LATEST = f"""
SELECT {SERIES_KEY}, mes, valor, response_id, count(*) OVER (PARTITION BY {SERIES_KEY}) AS observations
FROM {OBSERVATIONS_SUBQUERY} WHERE valor IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {SERIES_KEY}
                           ORDER BY mes DESC, fetched_at DESC, response_id DESC, element_no DESC) = 1
"""

STREAM_FILE_INTAKE = """
SELECT sha256(content) AS sha256, octet_length(content) AS size_bytes,
       first(file_path ORDER BY received_at, file_path) AS file_path, min(received_at) AS received_at,
       count(*) AS deliveries
FROM landing_files GROUP BY content
"""
