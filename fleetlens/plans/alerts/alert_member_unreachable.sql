-- Runs of good polls with an unreachable member throughout their last sixteen minutes.
SELECT * EXCLUDE (rule) FROM {{poll_rule_problems}} WHERE rule = 'member_unreachable'
