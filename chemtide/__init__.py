"""chemtide: Spark jobs for a compound-search and research-assistant workload.

Modules by family:

- ``functions``: Column functions (fingerprint encodings, JSON and text helpers).
- ``sources``: reading raw tables and writing output tables.
- ``operators``: DataFrame -> DataFrame operators, one module per family
  (molecules, catalog, search, memory, conversations, events, clinical).
- ``plans``: whole jobs over named tables, each a function of (spark, data_dir).
- ``streaming``: the Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
