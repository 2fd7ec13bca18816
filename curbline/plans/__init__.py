"""Named queries over a data directory.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Those
that write tables or reports also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
