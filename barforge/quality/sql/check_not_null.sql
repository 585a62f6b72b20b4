SELECT * FROM ${symbol_verdicts} WHERE rule_name LIKE '%not_null'
