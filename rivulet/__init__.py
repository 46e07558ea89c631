"""rivulet: batch and streaming log, message, ride, flight, product and player
ETL jobs expressed as plain Spark DataFrame operators.

Subpackages:

* ``sources``   - readers for text lines, CSV, catalog tables and streams
* ``sinks``     - table/file writers with truncate, append and day-partitioned modes
* ``functions`` - scalar ``Column`` expressions (time parsing, keyword flags, ...)
* ``operators`` - DataFrame-to-DataFrame transforms (parsing, aggregation,
  ranking, top-k, joins, user-function hooks)
* ``plans``     - the batch jobs, each a composition of the operators above
* ``streaming`` - the Structured Streaming jobs
"""

__version__ = "0.1.0"
