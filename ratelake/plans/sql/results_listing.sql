-- The first twenty municipal results by year, municipality, grade and network.
SELECT CAST(row_number() OVER (ORDER BY ano NULLS LAST, id_municipio NULLS LAST, serie NULLS LAST, rede NULLS LAST) AS INTEGER) AS posicao,
       ano, id_municipio, rede, taxa_alfabetizacao, media_portugues
FROM municipio ORDER BY posicao LIMIT 20
