"""gradelens: course-grade and student-review analytics as Spark DataFrame jobs.

Sub-packages:

- ``functions``: column expressions (course keys, number parsing, exact rounding).
- ``sources``: table scans, CSV and Parquet storage.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: jobs that read a data directory and return a result DataFrame.
- ``streaming``: incremental versions of the ingest, labelling and stats jobs.
"""

__version__ = "0.1.0"
