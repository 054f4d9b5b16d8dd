-- The samples beyond their limit.
SELECT * EXCLUDE (breached) FROM {{limited_samples}} WHERE breached
