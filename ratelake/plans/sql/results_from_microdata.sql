-- Results of all network codes derived from approved students, beside the published ones.
WITH students AS (
    SELECT ano, id_municipio, rede, coalesce(alfabetizado = '1', false) AS literate,
           CASE WHEN isnan(proficiencia) THEN NULL ELSE proficiencia END AS score,
           CASE WHEN isnan(peso_aluno) THEN NULL ELSE peso_aluno END AS w,
           coalesce(presenca = '1', false) AS present
    FROM alunos
), totals(code, member) AS (
    VALUES ('1', '1'), ('2', '2'), ('3', '3'), ('4', '4'), ('0', '1'), ('0', '2'), ('0', '3'), ('0', '4'),
           ('5', '2'), ('5', '3'), ('6', '1'), ('6', '2'), ('6', '3')
), counted AS (
    SELECT s.*, t.code, d.sigla_uf FROM students s JOIN totals t ON s.rede = t.member
    LEFT JOIN diretorio_municipio d USING (id_municipio) WHERE present = (score IS NOT NULL)
), placed AS (
    SELECT 'municipio' AS nivel, id_municipio AS local, * FROM counted
    UNION ALL SELECT 'uf', sigla_uf, * FROM counted WHERE sigla_uf IS NOT NULL
), derived AS (
    SELECT nivel, local, ano, code AS rede, count(*) AS alunos,
           100 * sum(CASE WHEN literate THEN w WHEN w IS NOT NULL THEN 0 END) / nullif(sum(w), 0) AS taxa_derivada,
           sum(w * score) / nullif(sum(CASE WHEN score IS NOT NULL THEN w END), 0) AS media_derivada
    FROM placed GROUP BY ALL
), published AS (
    SELECT 'municipio' AS nivel, id_municipio AS local, ano, rede, taxa_alfabetizacao, media_portugues FROM municipio
    UNION ALL SELECT 'uf', sigla_uf, ano, rede, taxa_alfabetizacao, media_portugues FROM uf
)
SELECT nivel, local, ano, rede, coalesce(alunos, 0) AS alunos, taxa_derivada, media_derivada,
       taxa_alfabetizacao AS taxa_publicada, media_portugues AS media_publicada
FROM derived FULL JOIN published USING (nivel, local, ano, rede)
