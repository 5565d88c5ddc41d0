-- The state of every prediction of the school year 2023, as of 15 January 2024.
WITH wanted AS (
    SELECT *, unnest(['0', '1', '2']) AS moment
    FROM (SELECT *, unnest(['ERE4P', 'ERE6P']) AS sujet FROM client_config WHERE annee = '2023')
), planned AS (
    SELECT sujet, id_client, annee AS annee_prediction, moment,
        CASE moment
            WHEN '0' THEN coalesce(min(date_prevu_1ere_prediction), (annee || '-09-01 00:00:00+00')::TIMESTAMPTZ)
            WHEN '1' THEN coalesce(min(date_prevu_2e_prediction), (annee || '-12-15 00:00:00+00')::TIMESTAMPTZ)
            WHEN '2' THEN coalesce(min(date_prevu_3e_prediction),
                ((annee::INT + 1) || '-04-15 00:00:00+00')::TIMESTAMPTZ)
        END AS planned_at
    FROM wanted GROUP BY sujet, id_client, annee, moment
)
SELECT *,
    CASE
        WHEN EXISTS (
            FROM run_ledger l
            WHERE (l.sujet, no_organisme, prediction_pour_annee, prediction_numero)
                    = (p.sujet, id_client, annee_prediction, moment)
                AND tp_est_fait = '1' AND tp_code_sortie = 'Complete'
        ) THEN 'done'
        WHEN planned_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00' THEN 'due'
        ELSE 'upcoming'
    END AS due_state
FROM planned p
