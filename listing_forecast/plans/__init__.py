"""End-to-end work over a folder of listing tables.

* ``jobs``         - train, evaluate, score and export; inputs are checked before any write.
* ``presets``      - model settings, feature sets and training row sets.
* ``tables``       - lazy access to the tables of one data folder.
* ``ingest``       - parsing and validation queries and the clean-table ingest jobs.
* ``summaries``    - reports and feature-layout queries.
* ``modeling``     - model, forecast and export queries.
* ``views``        - ad hoc SQL over frames registered as views.
* ``expected_sql`` - DuckDB SQL stating the exact answer of the deterministic queries.
"""
