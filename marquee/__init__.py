"""marquee: keep a wide film and TV title catalog fresh from daily landed feed files.

The package is organised by what a job touches:

* ``sources``   -- reading landed feed files and catalog tables, and the sinks that write
  snapshots, exports and append-only stores.
* ``functions`` -- column expressions shared by many jobs (empty-cell tests, key
  normalisation, date parsing, clipping).
* ``operators`` -- DataFrame-to-DataFrame jobs: feed extraction, routing, the rule-driven
  catalog merge, signals, release dates, availability and view facts.
* ``plans``     -- end-to-end jobs that read the stored tables from a folder and return a
  result DataFrame, one function per job.
* ``streaming`` -- the incremental jobs over newly landed files.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
