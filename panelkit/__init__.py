"""panelkit: Spark jobs for a survey-panel operation.

Two workloads live here:

* the daily participant import, which reads paged JSON responses of a
  panel REST API, validates every fetch attempt, flattens the records and
  refreshes the participant table all-or-nothing, with batch audits and run
  notices;
* run bookkeeping over the operations run log: applying run closes,
  latest status per task and day, holiday and prerequisite gates, and the
  reports built on them.

Every public function takes and returns Spark DataFrames (or takes a
SparkSession and a folder of input tables); all heavy work is expressed with
the DataFrame API so Catalyst plans it and executors run it.
"""

__all__ = ["session", "schemas"]
