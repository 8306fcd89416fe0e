"""Jobs of the lakehouse, one function per published table or report.

Each job function takes ``(spark, root)`` where ``root`` is the folder of the input tables
(``{root}/{name}.parquet``), plus optional keyword parameters, and returns a lazy DataFrame.
Where a job's rule can be stated in plain SQL, the module carries that SQL as a constant named
``<JOB>_SQL``; the tests evaluate it with DuckDB over the same tables and compare.
"""
