"""spindle: a Spark-native load-and-report engine for record collections.

Raw feeds of users, albums, editions, tracks, wish lists and owned copies are
staged, normalised into eight typed tables, audited against the catalogue's
integrity rules and published all at once, then queried by reports and
analytics.  Every step is a DataFrame plan; see README.md.
"""

from spindle.plans.curated import Catalog

__all__ = ["Catalog"]
