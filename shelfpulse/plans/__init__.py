"""Runnable jobs that read the input tables, chain the operators and write persistent outputs.

A job takes `(spark, data_dir)` and returns its result. Jobs that write also take `out_dir`, which defaults
to a new directory under `spark.checkpoint.dir`. The `*_sql` modules are reference implementations in
DuckDB SQL, using different algorithms where possible; the tests compare the jobs against them.
"""
