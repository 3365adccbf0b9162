"""Ready-to-run jobs.

Each job takes ``(spark, tables_dir)``, reads the input tables it needs from
the dataset folder by name and returns a lazy DataFrame.
"""
