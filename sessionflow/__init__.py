"""sessionflow: session analytics on music play logs, built on Spark DataFrames.

The library splits each listener's plays into sessions at an inactivity gap,
ranks sessions, finds the songs played most inside the longest ones, enriches
them with listener profiles, checks data quality between stages, and keeps the
tables current as late deliveries and profile changes arrive, in batch or as a
stream.

Subpackages:

* ``functions`` - column expressions (strict time parsing, text rules).
* ``sources``   - readers and writers: Parquet tables, lossless TSV, stored tables.
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - composed jobs and reports, one function per published query.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
