-- Present and absent students per year.
SELECT ano, coalesce(presenca = '1', false) AS presente, count(*)::BIGINT AS n
FROM alunos GROUP BY ALL
