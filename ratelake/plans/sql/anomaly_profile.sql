-- Quarantined rows by year, network and reason, with municipalities affected and share of the year.
WITH tagged AS (
    SELECT ano, rede, id_municipio,
           CASE WHEN coalesce(presenca = '1', false) AND (proficiencia IS NULL OR isnan(proficiencia)) THEN 'presente_sem_nota'
                WHEN NOT coalesce(presenca = '1', false) AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)
                    THEN 'ausente_com_nota' END AS motivo_quarentena
    FROM alunos
), per_year AS (SELECT ano, count(*) AS total FROM alunos GROUP BY ano)
SELECT t.ano, t.rede, t.motivo_quarentena, count(*)::BIGINT AS linhas,
       count(DISTINCT t.id_municipio)::BIGINT AS municipios,
       100.0 * count(*) / any_value(y.total) AS percentual
FROM tagged t LEFT JOIN per_year y ON t.ano IS NOT DISTINCT FROM y.ano
WHERE t.motivo_quarentena IS NOT NULL
GROUP BY t.ano, t.rede, t.motivo_quarentena
