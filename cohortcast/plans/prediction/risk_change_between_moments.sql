-- Pupils by their state at two moments that follow each other.
WITH latest AS (
    SELECT * REPLACE (if(isnan(prediction_probabilite), NULL, prediction_probabilite) AS prediction_probabilite)
    FROM risk_scores WHERE type_dataset = 'Prediction'
    QUALIFY row_number() OVER (
        PARTITION BY sujet, id_client, annee_prediction, moment, organisme, fiche
        ORDER BY scored_at DESC, score_id DESC
    ) = 1
), earlier AS (
    SELECT sujet, id_client, annee_prediction, moment AS from_moment, organisme, fiche,
        if(prediction_probabilite > 0.5, 'at_risk', 'clear') AS state
    FROM latest
), later AS (
    SELECT * REPLACE ((from_moment::INT - 1)::TEXT AS from_moment) FROM earlier
), compared AS (
    SELECT sujet, id_client, annee_prediction, from_moment FROM earlier
    INTERSECT
    SELECT sujet, id_client, annee_prediction, from_moment FROM later
), moves AS (
    SELECT sujet, id_client, annee_prediction, from_moment,
        coalesce(earlier.state, 'absent') AS from_state, coalesce(later.state, 'absent') AS to_state
    FROM earlier FULL JOIN later USING (sujet, id_client, annee_prediction, from_moment, organisme, fiche)
)
SELECT *, count(*) AS n_pupils FROM moves NATURAL JOIN compared GROUP BY ALL
