SELECT * FROM ${answer_verdicts} WHERE rule_name = 'symbol_in_set'
