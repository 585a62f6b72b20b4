WITH RECURSIVE edges AS MATERIALIZED ${dataset_edges},
closure(origin, dataset) AS (
    SELECT * FROM edges UNION SELECT origin, child FROM closure JOIN edges ON parent = dataset
),
stuck AS (SELECT dataset FROM closure WHERE origin IN (SELECT origin FROM closure WHERE origin = dataset)),
datasets AS (SELECT parent AS dataset FROM edges UNION SELECT child FROM edges),
walks(dataset, hops) AS (
    SELECT dataset, 0 FROM datasets WHERE dataset NOT IN (SELECT dataset FROM stuck)
    UNION
    SELECT child, hops + 1 FROM walks JOIN edges ON parent = dataset WHERE child NOT IN (SELECT dataset FROM stuck)
)
SELECT dataset, max(hops) AS wave, max(hops) IS NULL AS blocked, count(DISTINCT parent) AS parents
FROM datasets LEFT JOIN walks USING (dataset) LEFT JOIN edges ON child = dataset GROUP BY dataset
