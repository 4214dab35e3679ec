"""Ready-to-run jobs.

Each job is a function of ``(spark, data_dir)`` that reads the raw tables
under ``data_dir`` and returns the result as a DataFrame. Jobs that must
leave a table behind write it under a fresh folder in the session's shared
checkpoint folder and return the table as read back from storage.

Where a result can be stated as SQL, the module holds a DuckDB query over
the same raw tables (as views under their own names) that computes it
independently; the tests compare both.
"""
