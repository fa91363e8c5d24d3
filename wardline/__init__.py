"""wardline: a hospital workforce warehouse built on Spark DataFrames.

Employee roster snapshots and daily timesheet files arrive as all-text
extracts.  wardline stages and archives them, builds a checked star schema
(department, role, status, employment-period and shift dimensions; employee
and timesheet facts) and runs the workforce reports that sit on top of it.

Every transformation is a plain ``DataFrame -> DataFrame`` function built
from ``pyspark.sql.functions``; jobs that read and write storage take their
paths as arguments.
"""

__all__ = ["config", "schemas"]
