"""marquee: a PySpark engine for landing, typing, enriching, ranking and
publishing film catalogs.

The package is a set of ``DataFrame -> DataFrame`` operators plus a few jobs
that compose them.  Every step is expressed with the DataFrame API so Catalyst
can prune columns, push filters into the Parquet scans and choose join
strategies; no table is ever collected on the driver.

Layout:

* ``sources``   - raw table schemas, dated snapshot scans and sinks
* ``functions`` - column expressions: text parsers, KPIs, tag sets, serving text
* ``operators`` - table operators: landings, time-bounded lookups, the
                  similar-titles recommender, serving conformance, reports
* ``plans``     - the jobs (format, assemble, enrich, publish, run, backfill)
* ``streaming`` - Structured Streaming versions of the landing and upsert jobs
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
