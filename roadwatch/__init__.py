"""roadwatch: traffic-checkpoint analytics on Spark DataFrames, Spark SQL and Structured Streaming.

A passage is one capture of a vehicle (its plate, ``car``) by a camera at a roadside checkpoint
(a *monitor*).  The package cleans raw passage feeds, checks camera health, ranks checkpoints,
roads and speeds, follows vehicles along their routes, measures route conversion, draws
traffic-proportional samples and watches live feeds.

Layout:

* ``sources``   - reading and writing tables: Parquet tables, tab-separated text, catalog, JDBC.
* ``functions`` - column expressions shared by the jobs (cleaning, time keys, packed records).
* ``operators`` - ``DataFrame -> DataFrame`` analyses.
* ``plans``     - task-driven jobs and ready-made runs over a folder of tables.
* ``streaming`` - Structured Streaming ingest, windows and alerts.
"""

__version__ = "0.1.0"
