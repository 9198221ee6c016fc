"""equitab: synthetic-table generation and group-fairness auditing on Spark.

The package is organised by what a job needs:

* ``sources``   -- reading raw tables and configuration, schema checks, versioned outputs
* ``functions`` -- Column-expression building blocks (hash draws, group specs, rules, metrics)
* ``operators`` -- DataFrame -> DataFrame operators (preparation, audits, metrics, models, synthesis)
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming ingestion of the model-search log
"""

DATASETS = ("GERMAN CREDIT", "CARDIO", "CREDIT", "TRAVELTIME", "BANK", "LAW SCHOOL", "DIABETES")
