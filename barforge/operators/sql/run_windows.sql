-- One row per usable run and symbol.
SELECT * EXCLUDE (symbols, status), unnest(symbols) AS symbol FROM ${resolved_runs} WHERE status = 'ok'
