"""Ready-to-run plans. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables listed in ``pagetide.sources.files``. A plan reads its tables and
runs a job or an analysis without modifying ``data_dir``. Plans that persist data write it under
``location``, which defaults to a new directory under ``spark.checkpoint.dir``. Reusing a location
resumes or reruns the plan against the data stored there.

Plans that can be expressed in SQL have a DuckDB reference query of the same name in ``sql/``.
"""
