-- Per cohort, how many distinct rows break each rule of validation.
WITH pupils AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6)
), cells AS (
    UNPIVOT (SELECT row_no, moment, COLUMNS('^(res|nb_|note_passage)')::DOUBLE FROM pupils)
    ON COLUMNS('^(res|nb_|note_passage)') INTO NAME name VALUE value
), by_cells AS (
    SELECT row_no,
        bool_or(NOT starts_with(name, 'nb_') AND (value < 0 OR value > 100)) AS bad_mark,
        bool_or(starts_with(name, 'nb_') AND value < 0) AS negative_count,
        bool_or(NOT regexp_matches(name, '[0-9]e_etape') AND regexp_extract(name, 'etape_([0-9])', 1) > moment)
            AS future_term
    FROM cells WHERE NOT isnan(value) GROUP BY row_no
), judged AS (
    SELECT *, annee > annee_prediction AS after_target, coalesce(resultat_examen, res_examen) AS exam_mark,
        NOT isnan(exam_mark) AND NOT isnan(note_passage_examen_ecriture) AND (
            ind_echec_ecriture_examen = 1 AND exam_mark >= note_passage_examen_ecriture
            OR ind_echec_ecriture_examen = 0 AND exam_mark < note_passage_examen_ecriture
        ) AS label_conflict
    FROM pupils LEFT JOIN by_cells USING (row_no)
)
SELECT sujet, id_client, annee_prediction, moment, count(*) AS n_rows,
    count(*) FILTER (bad_mark) AS n_bad_mark,
    count(*) FILTER (negative_count) AS n_negative_count,
    count(*) FILTER (label_conflict) AS n_label_conflict,
    count(*) FILTER (after_target) AS n_after_target,
    count(*) FILTER (future_term) AS n_future_term,
    count(*) FILTER (bad_mark OR negative_count OR label_conflict OR after_target OR future_term) AS n_invalid
FROM judged GROUP BY ALL
