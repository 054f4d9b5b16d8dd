-- The live job ends with the same problems as the batch job.
SELECT * FROM {{cluster_alerts}}
