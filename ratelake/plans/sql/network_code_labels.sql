-- Municipal result rows per network code and its label from the dictionary's uf slice.
WITH dic AS (
    SELECT DISTINCT chave, valor FROM dicionario
    WHERE id_tabela = 'uf' AND nome_coluna = 'rede' AND chave IS NOT NULL
)
SELECT m.rede, d.valor AS rede_nome, count(*)::BIGINT AS n
FROM municipio m LEFT JOIN dic d ON m.rede = d.chave GROUP BY ALL
