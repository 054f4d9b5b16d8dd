-- Runs of good polls whose number of members differs from the one before.
SELECT * EXCLUDE (rule) FROM {{poll_rule_problems}} WHERE rule = 'members_changed'
