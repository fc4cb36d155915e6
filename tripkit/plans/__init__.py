"""Runnable jobs. Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a lazy DataFrame (jobs that maintain tables write
them first and return the stored result)."""
