"""Catalog views and tables for querying readings with SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.operators.yearly import temperature_readings

STORED_VIEW = "stored_readings"
TEMPERATURE_VIEW = "valid_temperatures"

MONTH_BUCKETS = 12


def register_views(readings: DataFrame) -> None:
    """Offer all rows as ``stored_readings`` and numeric temperatures as ``valid_temperatures``."""
    readings.createOrReplaceTempView(STORED_VIEW)
    temperature_readings(readings).createOrReplaceTempView(TEMPERATURE_VIEW)


def available_names(spark: SparkSession) -> list[str]:
    """Return the sorted names of the views and tables available in this session."""
    return sorted(row.tableName for row in spark.sql("SHOW TABLES").collect())


def write_month_buckets(readings: DataFrame, table_name: str, folder: str) -> None:
    """Create an ORC table in ``folder``, partitioned by year and bucketed by month."""
    (
        readings.hint("rebalance", "year", "month")
        .write.format("orc")
        .option("path", folder)
        .partitionBy("year")
        .bucketBy(MONTH_BUCKETS, "month")
        .saveAsTable(table_name)
    )


def read_month_buckets(spark: SparkSession, table_name: str) -> DataFrame:
    """Read a month-bucketed table for grouping by month.

    A bucketed scan would limit parallelism to twelve tasks. Wrapping ``month`` in a no-op
    expression stops the planner from using the bucketing, so it can split the scan by size.
    """
    return spark.table(table_name).withColumn("month", col("month").bitwiseOR(0))
