-- Runs of good polls without a running one in their last five minutes.
SELECT * EXCLUDE (rule) FROM {{poll_rule_problems}} WHERE rule = 'node_down'
