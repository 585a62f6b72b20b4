SELECT * FROM ${answer_verdicts} WHERE rule_name = 'key_unique'
