-- Rows per year (the vintage in target tables) of each table with a year column.
SELECT 'alunos' AS tabela, ano, count(*)::BIGINT AS linhas FROM alunos GROUP BY ano
UNION ALL SELECT 'municipio', ano, count(*)::BIGINT FROM municipio GROUP BY ano
UNION ALL SELECT 'uf', ano, count(*)::BIGINT FROM uf GROUP BY ano
UNION ALL SELECT 'meta_alfabetizacao_municipio', ano, count(*)::BIGINT FROM meta_alfabetizacao_municipio GROUP BY ano
UNION ALL SELECT 'meta_alfabetizacao_uf', ano, count(*)::BIGINT FROM meta_alfabetizacao_uf GROUP BY ano
UNION ALL SELECT 'meta_alfabetizacao_brasil', ano, count(*)::BIGINT FROM meta_alfabetizacao_brasil GROUP BY ano
