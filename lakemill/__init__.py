"""lakemill: DataFrame jobs that turn raw landed data into analysis-ready tables.

Sub-packages:

* ``sources``   - readers and writers: typed table loads, generic file I/O, landed CSV
  text, database reads.
* ``functions`` - Column expressions (number words, masking, currency text, dates).
* ``operators`` - reusable DataFrame -> DataFrame operators: profiling, cleansing,
  skew-safe rankings, table changes and history, file layout.
* ``plans``     - the business jobs built from them: retail analytics, card
  transactions, staff and employees, the logistics bronze/silver/gold flow.
* ``streaming`` - incremental file ingestion with Structured Streaming.
"""

__all__ = ["config"]
