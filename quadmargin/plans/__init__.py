"""Named jobs.  Each takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns one DataFrame; the heavy lifting stays in Spark."""
