"""clicktrail: click-through-rate analytics for search-result logs on Apache Spark.

The library rebuilds searches and sessions from day-partitioned impression logs,
credits searches that got no click with what the user went on to find, counts
shows, clicks and retentions per (search term, game), folds each day into capped
running totals and publishes the resulting rates to a key-value store or to
compressed files.  Every step is a DataFrame -> DataFrame function built from
Spark's native expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
