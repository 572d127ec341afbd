-- Official 2024 results with a target: how many met it, missed it, and the share met.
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
SELECT CAST(2024 AS BIGINT) AS ano, count(*)::BIGINT AS com_meta,
       count_if(taxa >= meta_taxa)::BIGINT AS atingiram,
       (count(*) - count_if(taxa >= meta_taxa))::BIGINT AS nao_atingiram,
       100.0 * count_if(taxa >= meta_taxa) / nullif(count(*), 0) AS percentual_atingiram
FROM official WHERE ano = 2024 AND meta_taxa IS NOT NULL
