-- Min and max score per literacy label and whether each label agrees with the 743 cutoff.
WITH g AS (
    SELECT alfabetizado, count(*)::BIGINT AS linhas, min(proficiencia) AS nota_min, max(proficiencia) AS nota_max
    FROM alunos WHERE proficiencia IS NOT NULL AND NOT isnan(proficiencia) GROUP BY alfabetizado
)
SELECT alfabetizado, linhas, nota_min, nota_max,
       CASE WHEN alfabetizado = '0' THEN nota_max < 743 WHEN alfabetizado = '1' THEN nota_min >= 743 END AS concordante
FROM g
