"""Purchase-log and user-profile analytics on Spark DataFrames.

The package keeps each user's running spend (counting a redelivered order once),
running item count and largest/smallest purchase, filters purchases by time,
amount, basket size or change in spend, ranks cities by profile count, assigns
time-ordered 64-bit ids, ingests raw delimited lines with a quarantine for bad
lines, and offers the per-user metrics over both tables and streams.

Layout:

* ``functions``  column expressions shared by the jobs (parsing, rendering, bits)
* ``sources``    readers for raw text lines, purchase lines and profile lines
* ``operators``  DataFrame -> DataFrame operators (running metrics, ledgers, ids,
                 filters, reports, profile analyses)
* ``sinks``      writers for rendered tuples and tagged reports
* ``plans``      table-level queries and packaged jobs taking ``(spark, data_dir)``
* ``streaming``  Structured Streaming forms of the running metrics
"""

__version__ = "0.1.0"
