"""chanscope: Spark-native analytics over dated snapshots of video-channel statistics.

The library turns landed API responses into typed raw snapshot tables, promotes new
snapshot days incrementally into curated Parquet tables, and reports on subscribers,
video counts, publishing trends, most-watched videos and monthly views.  Every
operator is a DataFrame-to-DataFrame function built from Spark's own expressions, so
Catalyst prunes, pushes down and plans it like any hand-written query.

Layout:

* ``functions``  column expressions (counter parsing, dates, object keys)
* ``sources``    table readers and writers (Parquet, partitioned CSV, catalog, JSON responses)
* ``operators``  reusable DataFrame operators (snapshots, joins, aggregates, ranking, history, quality)
* ``plans``      end-to-end jobs that read a folder of tables and return one result
* ``streaming``  arrival routing and incremental, restartable stream ingestion
"""

__version__ = "0.1.0"
