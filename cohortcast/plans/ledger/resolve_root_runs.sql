-- The root of each run, found by following parents one at a time until none is left or one repeats.
WITH RECURSIVE runs AS (
    SELECT run_id, last(parent_run_id ORDER BY metric_id) AS parent,
        max(if(isnan(num_value), NULL, num_value)) FILTER (metric_name = 'bACCURACY_CV') AS accuracy
    FROM run_metrics GROUP BY run_id
), climbs AS (
    SELECT run_id, [run_id] AS visited, parent FROM runs
    UNION ALL
    SELECT c.run_id, list_append(c.visited, c.parent), above.parent
    FROM climbs c LEFT JOIN runs above ON above.run_id = c.parent
    WHERE NOT list_contains(c.visited, c.parent)
), roots AS (
    SELECT run_id, visited[-1] AS root_run_id, (len(visited) - 1)::INT AS n_hops FROM climbs WHERE parent IS NULL
)
SELECT run_id, root_run_id, n_hops,
    if(root_run_id IS NULL, NULL, max(accuracy) OVER (PARTITION BY root_run_id)) AS best_cv_in_tree
FROM runs LEFT JOIN roots USING (run_id)
