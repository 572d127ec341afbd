-- Rows whose network code is null or has no label, in the microdata and the municipal results.
WITH a AS (SELECT DISTINCT chave FROM dicionario WHERE id_tabela = 'alunos' AND nome_coluna = 'rede' AND chave IS NOT NULL),
     u AS (SELECT DISTINCT chave FROM dicionario WHERE id_tabela = 'uf' AND nome_coluna = 'rede' AND chave IS NOT NULL)
SELECT 'alunos' AS tabela, count(*)::BIGINT AS linhas,
       count_if(rede IS NULL OR rede NOT IN (SELECT chave FROM a))::BIGINT AS sem_rotulo FROM alunos
UNION ALL
SELECT 'municipio', count(*)::BIGINT,
       count_if(rede IS NULL OR rede NOT IN (SELECT chave FROM u))::BIGINT FROM municipio
