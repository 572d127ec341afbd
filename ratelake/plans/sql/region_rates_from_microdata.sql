-- Participation metrics and recomputed rate per year and region, a ratio of sums over students.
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
), grouped AS (
    SELECT s.ano, d.nome_regiao, count(*)::BIGINT AS alunos_total, count_if(s.presente)::BIGINT AS alunos_presentes,
           CASE WHEN sum(s.peso_aluno) <> 0 THEN 100.0 * sum(CASE WHEN s.peso_aluno IS NOT NULL THEN
                CASE WHEN s.alfabetizado = '1' THEN s.peso_aluno ELSE 0 END END) / sum(s.peso_aluno) END
               AS taxa_oficial_calculada,
           100.0 * count_if(s.presente) / count(*) AS percentual_participacao
    FROM approved_public s JOIN diretorio_municipio d ON s.id_municipio = d.id_municipio
    GROUP BY s.ano, d.nome_regiao
)
SELECT ano, nome_regiao, alunos_total, alunos_presentes, taxa_oficial_calculada, percentual_participacao,
       taxa_oficial_calculada * percentual_participacao / 100 AS taxa_ajustada
FROM grouped
