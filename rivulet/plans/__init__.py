"""Batch jobs.  Each module holds the jobs of one data set:

* ``logs``     - JSON access logs: load, branch, per-user and per-minute traffic
* ``messages`` - broker messages: decode, normalise time, flag watched words
* ``rides``    - comma-separated ride points: typed, day-partitioned ingest
* ``flights``  - flight and carrier CSV: load, delay statistics
* ``products`` - product list: in-category price ranking
* ``players``  - player ratings: yearly weighted scores and top players
* ``trips``    - bike trips: materialised, reusable query results

Every job takes DataFrames or paths and table names; the ``*_job``
functions at the end of each module run a job over a folder of Parquet
tables and return its result as a DataFrame.
"""
