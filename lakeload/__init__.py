"""lakeload: audited, incremental ingestion of staged files into partitioned tables on Spark.

The package is organised the way a load runs:

* ``sources``    - reading the landing-zone tables, listing staged files, and the format readers.
* ``functions``  - column expressions shared by every job (stamps, folder dates, file classes, type rules).
* ``operators``  - DataFrame operators: file selection, union by name, schema evolution, stamping,
                   partitioned writes, the append-only ledger, rollback and vacuum.
* ``plans``      - whole jobs: ``ingest_table``, ``ingest_batch``, backfills and the operator reports.
* ``streaming``  - the Structured Streaming form of an append load.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
