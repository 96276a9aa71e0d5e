SELECT source_path, line_order, block_no, rule_id, end_line IS NOT NULL AS closed, line
FROM placed
WHERE block_no IS NOT NULL
