"""jobsift: job-post collection, cleaning, quality scoring, ranking and evaluation on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, usable with ``DataFrame.transform``. Jobs in ``jobsift.plans`` wire the
operators to tables stored as Parquet in one folder.
"""

__version__ = "0.1.0"
