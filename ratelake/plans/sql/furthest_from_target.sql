-- The ten official 2024 municipal results furthest below their current target.
WITH dic AS (
    SELECT DISTINCT chave, valor FROM dicionario
    WHERE id_tabela = 'alunos' AND nome_coluna = 'rede' AND chave IS NOT NULL
), prep AS (
    SELECT a.ano, a.id_municipio, a.id_aluno, a.rede, a.presenca, a.alfabetizado,
           CASE WHEN isnan(a.proficiencia) THEN NULL ELSE a.proficiencia END AS proficiencia,
           CASE WHEN isnan(a.peso_aluno) THEN NULL ELSE a.peso_aluno END AS peso_aluno,
           coalesce(a.presenca = '1', false) AS presente, d.valor AS rede_nome
    FROM alunos a LEFT JOIN dic d ON a.rede = d.chave
), tagged AS (
    SELECT *, CASE WHEN presente AND proficiencia IS NULL THEN 'presente_sem_nota'
                   WHEN NOT presente AND proficiencia IS NOT NULL THEN 'ausente_com_nota'
              END AS motivo_quarentena
    FROM prep
), approved_public AS (
    SELECT * FROM tagged
    WHERE motivo_quarentena IS NULL AND rede_nome IN ('Estadual', 'Municipal') AND ano IS NOT NULL
), metrics AS (
    SELECT ano, id_municipio, count(*)::BIGINT AS alunos_total,
           count_if(presente)::BIGINT AS alunos_presentes,
           CASE WHEN sum(peso_aluno) <> 0 THEN 100.0 * sum(CASE WHEN peso_aluno IS NOT NULL THEN
                CASE WHEN alfabetizado = '1' THEN peso_aluno ELSE 0 END END) / sum(peso_aluno) END
               AS taxa_oficial_calculada,
           100.0 * count_if(presente) / count(*) AS percentual_participacao
    FROM approved_public WHERE id_municipio IS NOT NULL
    GROUP BY ano, id_municipio
), newest AS (SELECT max(ano) AS v FROM meta_alfabetizacao_municipio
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
SELECT CAST(row_number() OVER (ORDER BY o.distancia_meta, o.id_municipio) AS INTEGER) AS posicao,
       o.id_municipio, o.nome, o.sigla_uf, o.taxa, o.meta_taxa, o.distancia_meta,
       x.percentual_participacao
FROM official o LEFT JOIN metrics x ON o.ano = x.ano AND o.id_municipio = x.id_municipio
WHERE o.ano = 2024 AND o.meta_taxa IS NOT NULL
ORDER BY posicao LIMIT 10
