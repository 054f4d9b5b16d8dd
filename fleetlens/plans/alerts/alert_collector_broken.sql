-- Runs of polls without a good one in their last five minutes.
SELECT * EXCLUDE (rule) FROM {{poll_rule_problems}} WHERE rule = 'collector_broken'
