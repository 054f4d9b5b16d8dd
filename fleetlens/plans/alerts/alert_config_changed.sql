-- Runs of polls whose configuration differs from the one before.
SELECT * EXCLUDE (rule) FROM {{poll_rule_problems}} WHERE rule = 'config_changed'
