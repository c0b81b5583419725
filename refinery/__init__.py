"""Refinery: Spark operators and jobs that refine raw order records into checked business tables.

Subpackages:

* ``functions``  column expressions: time parsing, code normalizing, exact money.
* ``operators``  DataFrame -> DataFrame operators: cleaning, filters, dedup,
  measures, checks, ranking, approximate sketches.
* ``sources``    typed ingestion, table names, staged table writes, audit rows.
* ``plans``      the order flows (bronze, silver, gold, report, web pipeline)
  and the jobs that run them over stored tables.
* ``streaming``  the same flows kept current from landing files with
  Structured Streaming.
"""

__version__ = "0.1.0"
