SELECT * FROM ${symbol_verdicts} WHERE rule_name IN ('close_min', 'volume_min')
