-- The newest national target path beside the national rate observed in each year.
WITH newest AS (SELECT max(ano) AS v FROM meta_alfabetizacao_brasil),
long_current AS (
    SELECT CAST(regexp_extract(coluna, '(\d{4})$', 1) AS BIGINT) AS ano_meta, meta_taxa
    FROM (SELECT COLUMNS('^meta_alfabetizacao_\d{4}$') FROM meta_alfabetizacao_brasil
                                 WHERE ano = (SELECT v FROM newest))
         UNPIVOT INCLUDE NULLS (meta_taxa FOR coluna IN (COLUMNS('^meta_alfabetizacao_\d{4}$')))
)
SELECT t.ano_meta, t.meta_taxa, b.taxa_alfabetizacao AS taxa_observada
FROM long_current t LEFT JOIN meta_alfabetizacao_brasil b ON b.ano = t.ano_meta
ORDER BY t.ano_meta
