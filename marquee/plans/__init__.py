"""End-to-end jobs over a folder of stored tables, one function per job.

Each job takes ``(spark, base)``, where ``base`` is the folder holding the catalog tables,
and returns a result DataFrame. Where a job's result can be stated in plain SQL, that SQL
sits beside it as ``<job>.sql`` and serves as its executable specification.
"""
