"""Batch entry points.

Every job takes a SparkSession and the directory containing its input tables, is configured by ``settings``,
and returns its result. Jobs that write output also take ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. Jobs that can be expressed in SQL have a reference query in ``sql/``.
"""
