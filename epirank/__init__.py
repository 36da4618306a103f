"""epirank: incremental ingestion and per-capita case-rate reporting on Spark.

The package is organised by role:

* ``functions``  -- column expressions (parsing counts, rounding, JSON, keys)
* ``sources``    -- readers for the raw inputs: wide series, API responses,
                    folder listings, the object store
* ``sinks``      -- writers: exact-name objects, partitioned Parquet, one CSV
* ``operators``  -- DataFrame -> DataFrame steps (filters, joins, aggregates,
                    top-k, sketches)
* ``plans``      -- end-to-end batch jobs composed from the operators
* ``streaming``  -- Structured Streaming versions of the jobs

Every job is declarative: it builds a logical plan and lets Catalyst prune,
push down and pick join strategies.  Python runs on executors only for I/O
(HTTP fetches, exact-name object writes, object listings) and one JSON
schema walker.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
