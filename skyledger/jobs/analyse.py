"""Yearly maximum temperatures from the ORC store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.yearly import yearly_max
from skyledger.sources import catalog
from skyledger.sources.store import Store
from skyledger.years import YearRange

log = logging.getLogger(__name__)

YEARLY_MAX_STATEMENT = f"""
SELECT year, usaf, max(temperature) AS max_temperature
FROM {catalog.TEMPERATURE_VIEW}
WHERE year BETWEEN :first_year AND :last_year
GROUP BY year, usaf
"""


@dataclass(frozen=True)
class YearlyMaxReport:
    """Maximum temperatures for a year range, plus the subranges missing from the store."""

    maxima: DataFrame
    absent_years: list[YearRange]


def analyse(
    spark: SparkSession,
    store_dir: str,
    first_year: str | int | None = None,
    last_year: str | int | None = None,
    *,
    strict: bool = False,
) -> YearlyMaxReport:
    """Compute the maximum temperature per year and usaf, reading only the requested years.

    The year range is validated before any data is read. Missing years are reported and skipped.
    With ``strict``, a non-integer temperature fails the job instead of being treated as missing.
    For a typed store partitioned by station, only the ORC footer statistics are read.
    """
    years = YearRange.parse(first_year, last_year)
    store = Store(spark, store_dir)
    missing_years = years.without(store.years())
    if missing_years:
        log.warning("the store has no rows for %s", ", ".join(map(str, missing_years)))
    if store.has_footer_maxima():
        return YearlyMaxReport(store.footer_maxima("temperature", years), missing_years)
    return YearlyMaxReport(
        yearly_max(store.read(years=years), strict=strict), missing_years
    )


def run_sql(
    readings: DataFrame, statement: str, parameters: dict[str, object] | None = None
) -> DataFrame:
    """Run ad hoc SQL against views over ``readings``. Named parameters use ``:name`` syntax."""
    spark = readings.sparkSession
    catalog.register_views(readings)
    log.info("available in SQL: %s", ", ".join(catalog.available_names(spark)))
    return spark.sql(statement, args=parameters)
