"""wardline: Spark jobs that load, clean, check and report on hospital records.

The package is organised by what a piece of code works on:

* ``functions``  - Column -> Column expressions (parsing, banding, flags, cleaning, text keys)
* ``sources``    - readers for input tables and landing files, table contracts, the stored-table store
* ``operators``  - DataFrame -> DataFrame building blocks (enrichment, quality checks, versions, intervals)
* ``plans``      - named jobs and reports, each a function of ``(spark, input_dir)``
* ``streaming``  - Structured Streaming ingestion and monitoring jobs
"""

__version__ = "0.1.0"
