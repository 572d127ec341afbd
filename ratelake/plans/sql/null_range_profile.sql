-- Rows, nulls of key measures and the range of published rates in the municipal results.
SELECT count(*)::BIGINT AS linhas,
       count_if(taxa_alfabetizacao IS NULL)::BIGINT AS taxa_nula,
       count_if(media_portugues IS NULL)::BIGINT AS media_nula,
       count_if(proporcao_aluno_nivel_0 IS NULL)::BIGINT AS prop_nivel_nula,
       min(taxa_alfabetizacao) AS taxa_min, max(taxa_alfabetizacao) AS taxa_max
FROM municipio
