-- 2024 student rows with both a score and a weight (neither null nor NaN).
SELECT * FROM alunos
WHERE ano = 2024 AND proficiencia IS NOT NULL AND NOT isnan(proficiencia)
  AND peso_aluno IS NOT NULL AND NOT isnan(peso_aluno)
