"""cardwatch: a PySpark engine for screening bank card activity.

The package loads transaction files, passport blacklists and terminal snapshots
into a warehouse, applies four fraud rules (bad passport, expired account, two
cities within an hour, amount guessing) and reports the hits.

Layout:

* ``functions``  column expressions: typing raw text, file-name dates, names.
* ``sources``    readers for the stored tables and the raw feed files.
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, history,
                 enrichment, rules, reports, analytics).
* ``plans``      jobs that read a data folder and compose operators; the
                 end-to-end, incremental and retry-safe warehouse runs.
* ``streaming``  Structured Streaming versions of ingestion and the rules.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
