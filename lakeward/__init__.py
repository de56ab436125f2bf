"""lakeward: Spark jobs that turn an operational property-insurance database into lake tables.

Layers:

* ``lakeward.functions`` -- ``Column -> Column`` expressions (tax-id digits, addresses, ages, amounts).
* ``lakeward.operators`` -- ``DataFrame -> DataFrame`` building blocks (lookup joins, range and as-of
  joins, ordered chains, dense ids, connected components, integrity checks, profiles).
* ``lakeward.sources`` -- the edges: the source database (JDBC or a folder of exported tables) and the
  lake (versioned snapshots, clustered layouts, file manifests).
* ``lakeward.plans`` -- the insurance model: curated tables, reports, integrity reports and the
  bronze/silver jobs.
* ``lakeward.streaming`` -- Structured Streaming versions of the ingestion and curation jobs.
"""

__version__ = "0.1.0"
