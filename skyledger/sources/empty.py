"""Empty DataFrames for sources that have no data yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with ``schema`` that the optimiser can prune from the plan."""
    fields = StructType.fromDDL(schema)
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)
