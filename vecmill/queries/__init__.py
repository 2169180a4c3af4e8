"""Jobs configured for a directory of company-profile tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. The ``*_SQL`` constant next to each query is the
equivalent DuckDB SQL, and the tests compare the two results.
"""
