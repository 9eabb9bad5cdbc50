"""Cohort administration on Spark.

Three families of jobs, all expressed as DataFrame plans:

* participation reporting over forum posts (first post per user and topic,
  per-topic deadlines, per-user and daily counts, roster reconciliation);
* balanced, repeatable random allocation of course members to dated slots
  under a capacity limit;
* submission reconciliation: which handles to collect, who grades what,
  how folders are renamed and which ones are surplus.

Every function takes and returns DataFrames, so plans compose with
``DataFrame.transform`` and Catalyst sees the whole query.
"""

__version__ = "0.1.0"
