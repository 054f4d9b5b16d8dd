-- Each poll once, with those of its answers that are valid JSON.
SELECT *, CASE WHEN json_valid(status_json) THEN status_json END::JSON AS status,
       CASE WHEN json_valid(cluster_json) THEN cluster_json END::JSON AS cluster,
       CASE WHEN json_valid(config_json) THEN config_json END::JSON AS config
FROM (SELECT DISTINCT * FROM node_polls)
