-- Texts held by at least half a percent of the non-idle sessions.
SELECT query, count(*) AS estimate, (sum(count(*)) OVER ())::BIGINT AS observations
FROM {{active_sessions}}
WHERE query IS NOT NULL
GROUP BY query
QUALIFY 200 * estimate >= observations
