"""nightjar: nightly archiving and reporting for identity-workflow audit data on Spark.

The source is a typed entity-attribute-value store (one ``objects`` table, an attribute
dictionary and one value table per data type).  The library flattens that store, resolves
references between objects, pivots finished requests and their approval responses into flat
history tables, shreds the XML request parameters into detail rows, and summarises each day's
volumes and approval latencies.  Every step is a DataFrame operator built from Spark's own
functions; the jobs that write are incremental and safe to rerun.
"""

from nightjar.config import ArchiveConfig

__all__ = ["ArchiveConfig"]
