"""larkspur: composable PySpark jobs for everyday data engineering at scale.

The package is organised by concern:

* ``sources``   -- readers and writers for files, message logs and databases.
* ``functions`` -- Column expressions (text, numbers, dates, JSON) built only
  from Spark's built-in functions so they stay inside whole-stage codegen.
* ``operators`` -- DataFrame -> DataFrame building blocks: relational helpers,
  nested-data flattening, ranking, file layout and table maintenance.
* ``plans``     -- the end-to-end jobs of each domain (flights, wiki edits,
  taxi trips, currency, bank statements, retail, reviews, sensors, messages).
* ``streaming`` -- Structured Streaming sources, windowed aggregates and
  replay-safe sinks.
"""

from larkspur.session import build_session, scratch_path, scratch_root

__all__ = ["build_session", "scratch_path", "scratch_root"]
