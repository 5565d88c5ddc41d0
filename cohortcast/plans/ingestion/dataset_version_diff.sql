-- The distinct records of each redelivery against those of the delivery before it.
WITH deliveries AS (
    SELECT delivery_id, file_path, max(line_text) FILTER (line_no = 1) AS header, list(DISTINCT line_text) AS texts
    FROM incoming_lines WHERE ends_with(file_path, '_raw.csv') GROUP BY ALL
), versions AS (
    SELECT *, list_filter(texts, lambda t: t NOT IN ('', header)) AS records,
        lag(delivery_id) OVER (PARTITION BY file_path ORDER BY delivery_id) AS previous_delivery_id
    FROM deliveries
)
SELECT later.delivery_id, later.file_path, later.previous_delivery_id,
    later.header != earlier.header AS header_changed,
    len(later.records) - len(list_intersect(later.records, earlier.records)) AS n_added,
    len(earlier.records) - len(list_intersect(later.records, earlier.records)) AS n_removed,
    len(list_intersect(later.records, earlier.records)) AS n_kept
FROM versions later JOIN versions earlier ON earlier.delivery_id = later.previous_delivery_id
