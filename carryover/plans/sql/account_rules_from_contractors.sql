-- Mapping rows with an action that fill Account from the contractor register.
SELECT target_field, transform_action, source_column, default_value, rule_expression
FROM field_mapping
WHERE transform_action IS NOT NULL
    AND target_object = 'Account'
    AND source_table = 'src_contractors'
