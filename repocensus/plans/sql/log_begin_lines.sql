SELECT source_path, line_order, begin_rule_id, entry_digits FROM parsed WHERE entry_digits IS NOT NULL
