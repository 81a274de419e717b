"""tidemart: reporting marts, data-quality checks, lineage and activity analytics on Spark.

The library turns raw commerce, payments, retail and smart-meter tables into staging
views and reporting marts, checks the raw inputs, extracts lineage from tables of SQL
text and rebuilds learner activity from a web request log.  Every job is a DataFrame
function: Spark plans, partitions and runs the work.
"""

from tidemart.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
