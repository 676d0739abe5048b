"""Jobs bound to a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

The parameters a job fixes (report dates, lookup keys, time limits, the run's
``now``) are module constants, so a job is reproducible from its inputs.
"""
