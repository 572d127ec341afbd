-- The three official public-network rows whose published and recomputed rates differ most.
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
), compared AS (
    SELECT m.ano, m.id_municipio, d.nome, d.sigla_uf, m.taxa_alfabetizacao, x.taxa_oficial_calculada,
           abs(x.taxa_oficial_calculada - m.taxa_alfabetizacao) AS diferenca
    FROM municipio m
    JOIN metrics x ON m.ano = x.ano AND m.id_municipio = x.id_municipio
    LEFT JOIN diretorio_municipio d ON m.id_municipio = d.id_municipio
    WHERE m.rede = '5' AND x.taxa_oficial_calculada IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY diferenca DESC, ano, id_municipio) AS INTEGER) AS posicao,
       ano, id_municipio, nome, sigla_uf, taxa_alfabetizacao, taxa_oficial_calculada, diferenca
FROM compared ORDER BY posicao LIMIT 3
