"""logspan: PySpark analytics for web-server access logs (Common Log Format).

Packages:

* ``logspan.functions``: column expressions (the line grammar, whitespace
  rules, local wall-clock arithmetic);
* ``logspan.sources``: readers and writers for line tables, text logs,
  request tables and the JSON summary;
* ``logspan.operators``: DataFrame operators (parsing, counts, rankings,
  sizes, time series, sessions, estimates, delivery checks, behaviour);
* ``logspan.plans``: jobs of ``(spark, tables_dir)`` and whole batch jobs;
* ``logspan.streaming``: exactly-once streaming ingest and running figures.
"""

__version__ = "0.1.0"
