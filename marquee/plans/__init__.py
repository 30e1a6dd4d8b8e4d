"""Runnable jobs: each takes ``(spark, tables_dir)``, reads the input tables it
needs and returns its result; each module lists its jobs in ``JOBS`` and the
SQL statement of each exactly stated result in a ``*_SQL`` constant."""
