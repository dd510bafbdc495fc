"""tidemark: table replication, type-2 history and reconciliation on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators plus a few
jobs that read and write tables.  Sub-packages:

* ``functions``  - column expressions (cursor parsing, delete flags, row
  fingerprints, derived business columns, catalog type mapping)
* ``sources``    - catalogs, extracts, JSON codec, JDBC scans and table sinks
* ``operators``  - history (SCD2), reconciliation, integrity checks and
  landing-log monitoring
* ``plans``      - replication cycles and table-level jobs built from the above
* ``streaming``  - Structured Streaming landing and history refresh
"""

__version__ = "0.1.0"
