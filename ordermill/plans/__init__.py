"""The jobs: end-to-end pipelines and one function per report.

Report functions take ``(spark, tables_dir)`` where ``tables_dir`` is a
folder holding one Parquet table per name (see :mod:`ordermill.tables`), and
return a DataFrame.  Functions that write (exports, loads) put their output in
a fresh folder under the session's ``spark.checkpoint.dir``.
"""
