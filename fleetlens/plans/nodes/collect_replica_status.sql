-- Whether each database is in recovery.
SELECT DISTINCT host, clock, 'pgsql.replica.status[]' AS item_key, in_recovery::INT AS status
FROM node_polls
WHERE in_recovery IS NOT NULL
