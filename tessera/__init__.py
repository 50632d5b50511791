"""tessera: marketing and clinic-operations analytics as Spark DataFrame jobs.

Every operator takes and returns DataFrames and is built from Spark SQL
expressions, joins, aggregates and windows, so Catalyst plans the work and it
scales with the cluster.  Modules:

* ``sources``   - declared-schema table readers, JSON page flatteners, sinks
* ``functions`` - reusable column expressions (validation, rounding, dates)
* ``operators`` - the analytics: attribution, identity, revenue, funnel,
  agents, calendar, quality, history, reports, web pages and price series
* ``plans``     - end-to-end jobs that read tables and publish results
* ``streaming`` - Structured Streaming wrappers of the incremental jobs
"""

__version__ = "0.1.0"
