"""Sales and indicator analytics on Apache Spark.

Column expressions live in ``tallyspark.functions``, reusable DataFrame
operators in ``tallyspark.operators``, table readers and file formats in
``tallyspark.sources``, the report and maintenance jobs in
``tallyspark.plans`` and the report-request stream in
``tallyspark.streaming``. Every job is a plain function of a SparkSession
and a folder of Parquet tables that returns a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
