-- Yearly change of each municipality's official rate against the pace its 2030 target demands.
WITH steps AS (
    SELECT id_municipio, ano, taxa_alfabetizacao AS taxa,
           lag(ano) OVER w AS ano_anterior, lag(taxa_alfabetizacao) OVER w AS taxa_anterior,
           row_number() OVER (PARTITION BY id_municipio ORDER BY ano DESC) AS n
    FROM municipio WHERE rede = '5' WINDOW w AS (PARTITION BY id_municipio ORDER BY ano)
), goal AS (
    SELECT id_municipio, meta_alfabetizacao_2030 AS meta FROM meta_alfabetizacao_municipio
    WHERE ano = (SELECT max(ano) FROM meta_alfabetizacao_municipio)
), paced AS (
    SELECT s.id_municipio, ano_anterior, taxa_anterior, ano, taxa,
           round((taxa - taxa_anterior) / (ano - ano_anterior), 6) AS variacao,
           round((meta - taxa) / (2030 - ano), 6) AS ritmo_necessario
    FROM steps s LEFT JOIN goal g USING (id_municipio) WHERE n = 1 AND ano_anterior IS NOT NULL
)
SELECT rank() OVER (ORDER BY variacao) AS posicao, *, variacao >= ritmo_necessario AS no_ritmo FROM paced
