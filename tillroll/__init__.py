"""Daily retail-sales ETL, audits and reports as PySpark DataFrame jobs.

Subpackages: ``functions`` (column builders), ``sources`` and ``sinks``
(readers and writers), ``operators`` (general DataFrame operators),
``plans`` (the job's stages, audits, reports), ``streaming`` (the stateful
steps on streams). ``tillroll.jobs`` runs each query over a folder of
stored tables.
"""
