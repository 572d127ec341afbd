-- Quarantined student rows per reason, most frequent first.
WITH prep AS (
    SELECT coalesce(presenca = '1', false) AS presente,
           CASE WHEN isnan(proficiencia) THEN NULL ELSE proficiencia END AS proficiencia
    FROM alunos
), tagged AS (
    SELECT CASE WHEN presente AND proficiencia IS NULL THEN 'presente_sem_nota'
                WHEN NOT presente AND proficiencia IS NOT NULL THEN 'ausente_com_nota' END AS motivo_quarentena
    FROM prep
)
SELECT motivo_quarentena, count(*)::BIGINT AS n FROM tagged WHERE motivo_quarentena IS NOT NULL
GROUP BY motivo_quarentena ORDER BY n DESC, motivo_quarentena
