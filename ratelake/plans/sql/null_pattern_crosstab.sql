-- Presence against score nullness (NaN as null), and rows where only one of weight and score is null.
WITH c AS (
    SELECT coalesce(presenca = '1', false) AS presente,
           proficiencia IS NULL OR isnan(proficiencia) AS sem_nota,
           peso_aluno IS NULL OR isnan(peso_aluno) AS sem_peso
    FROM alunos
)
SELECT count_if(presente AND NOT sem_nota)::BIGINT AS presente_com_nota,
       count_if(presente AND sem_nota)::BIGINT AS presente_sem_nota,
       count_if(NOT presente AND NOT sem_nota)::BIGINT AS ausente_com_nota,
       count_if(NOT presente AND sem_nota)::BIGINT AS ausente_sem_nota,
       count_if(sem_nota <> sem_peso)::BIGINT AS so_um_nulo
FROM c
