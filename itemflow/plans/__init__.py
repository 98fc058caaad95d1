"""Predefined jobs over a data directory, each called as `job(spark, data_dir, **settings)`.

A job reads its input tables, applies the operators and returns the result. It never modifies
`data_dir`. Jobs that write take an `output_dir`, which defaults to a new directory under the
session's shared directory; the tables written there can be used as input to another job.
"""
