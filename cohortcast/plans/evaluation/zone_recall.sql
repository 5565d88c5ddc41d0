-- Real and caught failures of each score set by zone.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, *, resultat_examen AS exam_mark,
        [resultat_final_3e_ecrire, resultat_ecriture_etape_1_4e_annee, resultat_ecriture_etape_2_4e_annee] AS marks
    FROM pupils_g4
    UNION ALL BY NAME
    SELECT 'ERE6P' AS sujet, *, res_examen AS exam_mark,
        [res_final_5e_ecrire, res_etape_1_ecrire, res_etape_2_ecrire] AS marks
    FROM pupils_g6
), marked AS (
    SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        if(isnan(ind_echec_ecriture_examen), NULL, ind_echec_ecriture_examen) AS label,
        if(isnan(exam_mark), NULL, exam_mark) AS exam_mark,
        CASE
            WHEN moment = '2' AND count(if(isnan(marks[3]), NULL, marks[3])) OVER cohort > 0 THEN 3
            WHEN moment != '0' AND count(if(isnan(marks[2]), NULL, marks[2])) OVER cohort > 0 THEN 2
            ELSE 1
        END AS mark_no,
        if(isnan(marks[mark_no]), NULL, marks[mark_no]) AS writing_mark
    FROM pupils WINDOW cohort AS (PARTITION BY sujet, id_client, annee_prediction, moment)
), placed AS (
    SELECT s.*, unnest([1, 2, 3, 4]) AS zone_no,
        CASE
            WHEN ind_echec_ecriture_examen = 0 THEN 0
            WHEN writing_mark BETWEEN 0 AND 59 THEN 1
            WHEN writing_mark > 59 AND writing_mark <= 73 THEN 2
            WHEN writing_mark > 73 AND writing_mark <= 100 THEN 3
        END AS own_zone,
        own_zone + writing_mark + if(isnan(prediction_probabilite), NULL, prediction_probabilite) IS NOT NULL
            AS is_valid
    FROM risk_scores s LEFT JOIN (SELECT DISTINCT * FROM marked) p
        ON (s.sujet, s.id_client, s.annee_prediction, s.moment, s.organisme, s.fiche, s.annee)
            = (p.sujet, p.id_client, p.annee_prediction, p.moment, p.organisme, p.fiche, p.annee)
        AND (s.ecole, s.groupe_repere, s.sexe) IS NOT DISTINCT FROM (p.ecole, p.groupe_repere, p.sexe)
    WHERE ind_echec_ecriture_examen IN (0, 1)
), counts AS (
    SELECT sujet, id_client, annee_prediction, moment, type_dataset, zone_no,
        count(*) FILTER (is_valid AND own_zone = zone_no) AS n_failed,
        count(*) FILTER (is_valid AND own_zone = zone_no AND prediction_probabilite > 0.5) AS n_caught,
        count(*) FILTER (NOT is_valid) AS n_invalid
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE (n_invalid),
    coalesce(n_caught * 100 / nullif(n_failed, 0), 0) AS ratio,
    printf('%.1f%%', ratio) AS ratio_text,
    coalesce(sum(n_caught) OVER score_set * 100 / nullif(sum(n_failed) OVER score_set, 0), 0) AS overall_ratio,
    n_invalid
FROM counts WINDOW score_set AS (PARTITION BY sujet, id_client, annee_prediction, moment, type_dataset)
