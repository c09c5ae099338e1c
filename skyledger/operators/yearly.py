"""Temperature statistics per year and usaf.

These analyses include every stored row, even duplicates, revisions and invalid dates.
All wban values that share a usaf are aggregated together.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, get, size, when

from skyledger.functions.measures import parse_measure
from skyledger.functions.text import parse_integer
from skyledger.operators.skew import rows_at_maximum, with_descending_rank
from skyledger.schema import READING_COLUMNS, STATION, TIME_FIELDS, YEAR_USAF


def with_valid_temperature(readings: DataFrame) -> DataFrame:
    """Filter to rows with a valid temperature and cast that column to an integer."""
    valid = readings.filter(parse_measure("temperature").isNotNull())
    return valid.withColumn("temperature", col("temperature").try_cast("int"))


def temperature_readings(readings: DataFrame) -> DataFrame:
    """Select the time, numeric temperature and station of each row with a valid temperature."""
    return with_valid_temperature(readings).select(
        *TIME_FIELDS, "temperature", "wban", "usaf"
    )


def yearly_max(readings: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the maximum temperature per year and usaf, omitting groups with no temperature.

    With ``strict``, a non-integer temperature fails the job instead of being skipped.
    """
    max_temp = F.max(parse_measure("temperature", strict=strict)).alias(
        "max_temperature"
    )
    return (
        readings.groupBy(*YEAR_USAF)
        .agg(max_temp)
        .filter(col("max_temperature").isNotNull())
    )


def max_and_count(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return ``max_temperature`` and the count of valid ``readings`` per year and usaf."""
    parsed = readings.withColumn("temperature", parse_measure("temperature"))
    stats = parsed.groupBy(*YEAR_USAF, *extra_keys).agg(
        F.max("temperature").alias("max_temperature"),
        count("temperature").alias("readings"),
    )
    return stats.filter(col("readings") > 0)


def temperature_ranks(readings: DataFrame) -> DataFrame:
    """Rank each temperature within its year and usaf, hottest first. Ties share a rank."""
    temperatures = with_valid_temperature(readings).select(
        *TIME_FIELDS, "temperature", *STATION
    )
    return with_descending_rank(
        temperatures, YEAR_USAF, "temperature", "temperature_rank"
    )


def hottest_readings(readings: DataFrame) -> DataFrame:
    """Return the full records whose temperature equals the maximum for their year and usaf."""
    parsed = readings.select(*READING_COLUMNS).withColumn(
        "temperature", parse_measure("temperature")
    )
    return rows_at_maximum(parsed, YEAR_USAF, "temperature")


def hottest_stations(maxima: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's ``top_n`` ranks by maximum, with the previous year's maximum and rank."""
    ranked = with_descending_rank(maxima, ["year"], "max_temperature", "place")
    usaf_window = Window.partitionBy("usaf").orderBy(col("year").cast("long"))
    previous_year_window = usaf_window.rangeBetween(-1, -1)
    return ranked.select(
        "*",
        F.max("max_temperature").over(previous_year_window).alias("previous_max"),
        F.max("place").over(previous_year_window).alias("previous_place"),
    ).filter(col("place") <= top_n)


def monthly_extremes(readings: DataFrame) -> DataFrame:
    """Compute the row count and temperature count, minimum and maximum per year, usaf and month."""
    parsed = readings.withColumn("temperature", parse_measure("temperature"))
    return parsed.groupBy(*YEAR_USAF, "month").agg(
        count("*").alias("row_count"),
        count("temperature").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    )


def process_year_requests(requests: DataFrame, maxima: DataFrame) -> DataFrame:
    """Validate each request's ``args`` and join valid requests to the yearly maxima.

    ``status`` is "bad_argument", "bad_range", "no_data" or "ok". Each range is filtered to the
    years that have data and then joined on year, so wide ranges add no overhead.
    """
    first, last = (parse_integer(get("args", index), padded=False) for index in (0, 1))
    stored_years = maxima.select(collect_set("year")).scalar()
    ranges = requests.select(
        "request_id",
        first.alias("first"),
        last.alias("last"),
        stored_years.alias("stored"),
    )
    years_in_range = F.filter(
        "stored", lambda year: year.between(col("first"), col("last"))
    )
    status = (
        when(col("first").isNull() | col("last").isNull(), "bad_argument")
        .when(col("first") > col("last"), "bad_range")
        .when(size("years") == 0, "no_data")
        .otherwise("ok")
    )
    validated = ranges.withColumn("years", years_in_range).withColumn("status", status)
    # An inner join lets Spark broadcast the requests; an outer join would shuffle maxima by year.
    matched = validated.select(
        "request_id", "status", explode("years").alias("year")
    ).join(maxima, "year")
    rejected = validated.filter(col("status") != "ok").select("request_id", "status")
    return matched.unionByName(rejected, allowMissingColumns=True).select(
        "request_id", "status", *YEAR_USAF, "max_temperature"
    )
