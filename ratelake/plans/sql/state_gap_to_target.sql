-- Each state's published public-network rate per year against its newest-vintage target.
WITH newest AS (SELECT max(ano) AS v FROM meta_alfabetizacao_uf),
long_current AS (
    SELECT sigla_uf, CAST(regexp_extract(coluna, '(\d{4})$', 1) AS BIGINT) AS ano_meta, meta_taxa
    FROM (SELECT sigla_uf, COLUMNS('^meta_alfabetizacao_\d{4}$') FROM meta_alfabetizacao_uf
                                 WHERE ano = (SELECT v FROM newest))
         UNPIVOT INCLUDE NULLS (meta_taxa FOR coluna IN (COLUMNS('^meta_alfabetizacao_\d{4}$')))
)
SELECT u.ano, u.sigla_uf, u.taxa_alfabetizacao AS taxa, t.meta_taxa,
       u.taxa_alfabetizacao - t.meta_taxa AS distancia_meta,
       CASE WHEN u.taxa_alfabetizacao IS NOT NULL AND t.meta_taxa IS NOT NULL
            THEN u.taxa_alfabetizacao >= t.meta_taxa END AS atingiu_meta
FROM uf u LEFT JOIN long_current t ON u.sigla_uf = t.sigla_uf AND u.ano = t.ano_meta
WHERE u.rede = '5'
