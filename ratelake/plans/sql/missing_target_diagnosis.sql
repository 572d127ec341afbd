-- Official 2024 public-network results without a current target, and whether the place is in any vintage.
WITH newest AS (SELECT max(ano) AS v FROM meta_alfabetizacao_municipio
), wide_current AS (
    SELECT * FROM meta_alfabetizacao_municipio WHERE ano = (SELECT v FROM newest)
), long_current AS (
    SELECT id_municipio, CAST(regexp_extract(coluna, '(\d{4})$', 1) AS BIGINT) AS ano_meta, meta_taxa
    FROM (SELECT id_municipio, COLUMNS('^meta_alfabetizacao_\d{4}$') FROM wide_current)
         UNPIVOT INCLUDE NULLS (meta_taxa FOR coluna IN (COLUMNS('^meta_alfabetizacao_\d{4}$')))
), official AS (
    SELECT m.ano, m.id_municipio, d.nome, d.sigla_uf, m.taxa_alfabetizacao AS taxa, t.meta_taxa,
           m.taxa_alfabetizacao - t.meta_taxa AS distancia_meta
    FROM municipio m
    LEFT JOIN diretorio_municipio d ON m.id_municipio = d.id_municipio
    LEFT JOIN long_current t ON m.id_municipio = t.id_municipio AND m.ano = t.ano_meta
    WHERE m.rede = '5'
)
SELECT o.id_municipio, o.nome, o.sigla_uf,
       o.id_municipio IN (SELECT id_municipio FROM meta_alfabetizacao_municipio WHERE id_municipio IS NOT NULL)
           AS em_alguma_safra
FROM official o WHERE o.ano = 2024 AND o.meta_taxa IS NULL
