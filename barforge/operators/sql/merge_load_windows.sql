WITH windows AS ${run_windows},
days AS (SELECT DISTINCT symbol, start_date + unnest(range(end_date - start_date + 1))::INT AS day FROM windows),
stretches AS (
    SELECT symbol, min(day) AS start_date, max(day) AS end_date
    FROM (SELECT *, day - row_number() OVER (PARTITION BY symbol ORDER BY day)::INT AS anchor FROM days)
    GROUP BY symbol, anchor
)
SELECT s.symbol, s.start_date, s.end_date, count(*) AS runs,
       sum(w.end_date - w.start_date + 1)::BIGINT AS requested_days
FROM stretches s JOIN windows w ON w.symbol = s.symbol AND w.start_date BETWEEN s.start_date AND s.end_date
GROUP BY ALL
