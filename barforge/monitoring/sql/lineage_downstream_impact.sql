WITH RECURSIVE edges AS MATERIALIZED ${dataset_edges},
reach(origin, dataset, hops) USING KEY (origin, dataset) AS (
    SELECT parent, child, 1 FROM edges WHERE parent NOT IN (SELECT child FROM edges)
    UNION ALL
    SELECT DISTINCT origin, child, hops + 1 FROM reach r JOIN edges ON parent = dataset
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach seen WHERE seen.origin = r.origin AND seen.dataset = child)
)
SELECT *, dataset NOT IN (SELECT parent FROM edges) AS is_leaf FROM reach
