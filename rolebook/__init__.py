"""rolebook: people who hold overlapping roles, on Spark.

One identity table (``person``) is shared by two role tables (``customer_role``
and ``employee_role``).  The package reassembles full records with joins,
answers selection, set and statistics queries, applies change feeds in bulk,
checks the model's constraints across whole tables, migrates flat legacy
tables into the shared model and keeps results current from streams.

Layout:

* ``schema``      declared column types, limits and allowed values.
* ``sources``     reading tables with declared types, writing and storing them.
* ``functions``   column expressions shared by many operators (rules, stats).
* ``operators``   DataFrame-to-DataFrame operators; they trigger no action.
* ``plans``       named jobs: read tables under a folder, run operators, write.
* ``streaming``   Structured Streaming versions of the change jobs.
"""

__all__ = ["schema"]
