-- Student rows and missing (null or NaN) scores per year and literacy label.
SELECT ano, alfabetizado, count(*)::BIGINT AS n,
       count_if(proficiencia IS NULL OR isnan(proficiencia))::BIGINT AS prof_nula
FROM alunos GROUP BY ano, alfabetizado ORDER BY ano NULLS LAST, alfabetizado NULLS LAST
