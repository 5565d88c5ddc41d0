-- When each cohort was first scored, against the date planned for it.
WITH scored AS (
    SELECT sujet, id_client, annee_prediction AS annee, moment, make_timestamp(epoch_us(min(scored_at))) AS first_at
    FROM risk_scores WHERE type_dataset = 'Prediction' GROUP BY ALL
), planned AS (
    SELECT sujet, id_client, annee, moment, first_at,
        CASE moment
            WHEN '0' THEN coalesce(min(date_prevu_1ere_prediction), (annee || '-09-01 00:00:00+00')::TIMESTAMPTZ)
            WHEN '1' THEN coalesce(min(date_prevu_2e_prediction), (annee || '-12-15 00:00:00+00')::TIMESTAMPTZ)
            WHEN '2' THEN coalesce(min(date_prevu_3e_prediction),
                ((annee::INT + 1) || '-04-15 00:00:00+00')::TIMESTAMPTZ)
        END AS planned_at
    FROM scored LEFT JOIN client_config USING (id_client, annee)
    GROUP BY sujet, id_client, annee, moment, first_at
)
SELECT sujet, id_client, annee AS annee_prediction, moment,
    strftime(first_at, '%Y-%m-%d %H:%M') AS first_scored,
    (year(first_at) - (month(first_at) < 7)::INT)::INT AS school_year,
    school_year = annee::INT AS is_live,
    make_timestamp(epoch_us(planned_at))::DATE AS planned_on,
    if(is_live, first_at::DATE - planned_on, NULL)::INT AS days_late
FROM planned
