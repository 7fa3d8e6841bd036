"""careloom: home-care workforce analytics on Spark.

The library loads caregiver and visit exports, cleans them and upserts them into
typed stage tables, normalises the stage into a small relational model with key and
reference checks, and reports on completed visits, reliability, visit durations,
documentation quality, clock anomalies and overtime.

Layout:

* ``functions``  column expressions: cell cleaning, casts, elapsed time, rounding.
* ``sources``    export readers (Parquet tables or headed CSV) and the snapshot store.
* ``operators``  reusable DataFrame operators: last-line-wins merge, exact and
                 approximate percentiles, running-maximum overlap detection, checks.
* ``plans``      the jobs: stage, model, marts, reports, quality and nightly refresh.
* ``streaming``  Structured Streaming versions of the stage load and three marts.
"""

from careloom.rules import Rules

__all__ = ["Rules"]
