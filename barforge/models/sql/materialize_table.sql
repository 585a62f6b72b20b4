SELECT *, date_trunc('month', trade_date)::DATE AS trade_month FROM ${daily_snapshot}
