"""Batch jobs that read an input directory, compose operators and models, and return a result.

Every job has the signature ``job(spark, input_dir, ...)``. Jobs that write tables, models or
reports also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs expressible in SQL have a reference query in ``sql/<job>.sql`` that the tests compare against.
"""
