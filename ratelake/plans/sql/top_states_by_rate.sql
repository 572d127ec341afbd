-- The five states with the highest published 2024 public-network rate.
SELECT CAST(row_number() OVER (ORDER BY taxa_alfabetizacao DESC NULLS LAST, sigla_uf) AS INTEGER) AS posicao,
       sigla_uf, taxa_alfabetizacao
FROM uf WHERE ano = 2024 AND rede = '5' ORDER BY posicao LIMIT 5
