"""Predefined analyses of a data folder, each a function of ``(spark, data_dir)``.

They run the library's operators and jobs with fixed settings; job output goes to a new folder
under ``spark.checkpoint.dir``. Each module has a ``<module>_sql`` counterpart with an independent
reference implementation in DuckDB SQL, and the tests compare the two.
"""
