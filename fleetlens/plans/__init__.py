"""Reports and batch jobs, one package per domain.

Each module has two layers: transforms from DataFrames to DataFrames, and jobs that take
``(spark, source, ...)``, read the landed tables under ``source`` and apply those transforms. A job
that writes tables also takes ``output``; without it, it writes to a temporary folder.

The ``.sql`` file named after a job is its reference implementation in plain SQL, used by the tests.
"""
