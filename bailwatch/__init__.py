"""Lease deadline analytics on Spark.

The library rebuilds lease records from report-style spreadsheet exports of
many property portfolios at once, joins leases to their addresses, applies
the notice rules of each lease type for a given day and renders one reminder
message per portfolio into an outbox table.

Layout:

* ``functions``  column expressions (text cleaning, dates, lease rules, HTML);
* ``operators``  generic DataFrame operators (skew-safe fills, ordered
  concatenation, chunked ranking, salted joins, connected components);
* ``sources``    sheet tables, workbook discovery, XLSX decoding, outbox;
* ``plans``      the lease queries composed from the above;
* ``streaming``  incremental versions over arriving files;
* ``jobs``       entry points taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
