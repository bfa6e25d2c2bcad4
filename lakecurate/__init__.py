"""lakecurate: curate messy order events into trustworthy, queryable lake tables on Spark.

The package is organised by role:

* ``lakecurate.functions`` - column expressions (time parsing, casts, money, seeded draws, JSON lines)
* ``lakecurate.operators`` - DataFrame-to-DataFrame steps (curate, quality rules, reports, audits)
* ``lakecurate.sources`` - reading and writing the raw and curated zones, and the catalog
* ``lakecurate.plans`` - end-to-end batch jobs built from the steps above
* ``lakecurate.streaming`` - Structured Streaming jobs over the raw zone
* ``lakecurate.queries`` - ready-made entry points taking ``(spark, tables_dir)``
"""

__all__ = ["orders"]
