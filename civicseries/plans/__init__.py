"""End-to-end jobs.  Each public job is a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as ``<name>.parquet``.
Jobs that store tables write under the folder named by
``spark.checkpoint.dir`` (see ``civicseries.session.run_dir``).
"""
