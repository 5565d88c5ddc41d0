-- Gaps between target pupils and their scores, counted in distinct row keys.
WITH pupils AS (
    SELECT 'ERE4P' AS sujet, * FROM pupils_g4 UNION ALL BY NAME SELECT 'ERE6P' AS sujet, * FROM pupils_g6
), targets AS (
    SELECT DISTINCT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe,
        isnan(ind_echec_ecriture_examen) IS NOT FALSE AS no_label
    FROM pupils WHERE annee = annee_prediction
), scores AS (
    SELECT sujet, id_client, annee_prediction, moment, organisme, fiche, ecole, groupe_repere, annee, sexe, count(*)
        AS n,
        last(isnan(prediction_probabilite) IS NOT FALSE ORDER BY scored_at, score_id) AS no_probability
    FROM risk_scores WHERE type_dataset = 'Prediction' GROUP BY ALL
), counts AS (
    SELECT coalesce(p.sujet, s.sujet) AS sujet, coalesce(p.id_client, s.id_client) AS id_client,
        coalesce(p.annee_prediction, s.annee_prediction) AS annee_prediction, coalesce(p.moment, s.moment) AS moment,
        count(*) FILTER (n > 0 AND no_label IS NOT NULL) AS n_matched,
        count(*) FILTER (n IS NULL) AS n_unscored,
        count(*) FILTER (no_label IS NULL) AS n_orphans,
        count(*) FILTER (n > 1) AS n_rescored,
        count(*) FILTER (n > 0 AND no_label) AS n_no_label,
        count(*) FILTER (no_probability AND no_label IS NOT NULL) AS n_no_probability
    FROM targets p FULL JOIN scores s
        ON (s.sujet, s.id_client, s.annee_prediction, s.moment, s.organisme, s.fiche, s.annee)
            = (p.sujet, p.id_client, p.annee_prediction, p.moment, p.organisme, p.fiche, p.annee)
        AND (s.ecole, s.groupe_repere, s.sexe) IS NOT DISTINCT FROM (p.ecole, p.groupe_repere, p.sexe)
    GROUP BY ALL
)
SELECT *, n_unscored + n_orphans + n_rescored + n_no_label + n_no_probability = 0 AS is_clean FROM counts
