"""Named jobs: each reads its tables under a folder and returns a DataFrame.

A job takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``.  Read-only jobs return a lazy DataFrame; jobs
that change or store tables write under a new folder (see
``rolebook.sources.store``) and return their outcome read back from it.
"""
