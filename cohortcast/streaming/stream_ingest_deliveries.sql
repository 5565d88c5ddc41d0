-- The newest delivery of each path once all lines have arrived.
WITH counted AS (
    SELECT *, len(regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1))::INT AS n_fields,
        count(DISTINCT delivery_id) OVER (PARTITION BY file_path) AS n_deliveries
    FROM incoming_lines WHERE ends_with(file_path, '_raw.csv')
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_path)
)
SELECT h.file_path, h.n_deliveries, h.delivery_id, h.n_fields AS n_columns,
    count(*) FILTER (r.line_text NOT IN ('', h.line_text) AND r.n_fields = h.n_fields) AS n_accepted,
    count(*) FILTER (r.line_text NOT IN ('', h.line_text) AND r.n_fields != h.n_fields) AS n_rejected,
    count(*) FILTER (r.line_text IN ('', h.line_text) AND r.line_no > 1) AS n_skipped
FROM counted h JOIN counted r ON r.delivery_id = h.delivery_id AND h.line_no = 1
GROUP BY ALL
