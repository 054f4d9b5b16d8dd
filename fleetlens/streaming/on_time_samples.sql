-- The samples that came at most ten minutes late.
SELECT * FROM agent_samples WHERE received - clock <= 600
