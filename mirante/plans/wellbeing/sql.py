"""DuckDB SQL equivalents of the well-being jobs."""

from mirante.functions.sql import number

WELLBEING_BY_REGION = """
SELECT w.nome_mun, variavel, valor, ano, codibge, categoria, regiao_turistica
FROM wellbeing_indicators w LEFT JOIN municipalities USING (codibge)
"""

WELLBEING_RANKING = f"""
SELECT *, rank() OVER (PARTITION BY ano, categoria, regiao_turistica ORDER BY round(score, 9) DESC)::INT AS place,
       lag(score) OVER (PARTITION BY categoria, codibge ORDER BY ano) AS previous_score
FROM (SELECT ano, categoria, codibge, regiao_turistica, avg({number("valor")}) AS score
      FROM (SELECT DISTINCT * FROM wellbeing_indicators) JOIN municipalities USING (codibge)
      GROUP BY ALL HAVING score IS NOT NULL)
"""
