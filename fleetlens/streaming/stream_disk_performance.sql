-- The live job ends with the same samples as the batch job.
SELECT * FROM {{disk_performance}}
