"""Detect and adjust persistent level shifts, such as those from sensor changes or relocations.

A station and its neighbours share the same weather, so it cancels in their difference series and a
shift appears as a step change. A single pair cannot identify which station shifted, so a shift is
attributed to a station if most of its near neighbours show it on the same date (after Menne and
Williams, 2009). If only one does, secondary references decide: distant stations and the station's
own anomalies. A step that remains ambiguous is reported for both stations, but neither is adjusted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    desc,
    expr,
    first,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    map_values,
    max_by,
    median,
    pmod,
    posexplode,
    rint,
    signum,
    some,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from skyledger.functions.stations import station_id
from skyledger.models.normals import daily_means, normal_temperature, regional_normals
from skyledger.operators.hourly import station_window
from skyledger.operators.neighbours import assign_spatial_partitions, nearest_stations
from skyledger.operators.skew import broadcast_if_small, task_count
from skyledger.schema import STATION

_EVIDENCE = ("neighbours", "witnesses", "t_value", "support")

# A station's readings are shuffled to its neighbours' partitions in segments of this many days.
_SEGMENT_DAYS = 64


@dataclass(frozen=True)
class ShiftDetectionConfig:
    """Thresholds for level shift detection. Temperatures are in tenths of a degree."""

    # Neighbours are reselected for each period from the stations that report in it.
    neighbours: int = 8
    period_days: int = 90
    # Only near neighbours are used to detect a step. Distant ones still help to attribute it.
    near_km: float = 300.0
    within_km: float = 1500.0
    # Window length on each side of a date, and the minimum non-null differences per window.
    window_days: int = 30
    min_days: int = 10
    # Smaller steps are indistinguishable from slight seasonal differences between neighbours.
    min_shift: float = 10.0
    min_t_value: float = 5.0
    min_witnesses: int = 2
    # Weather is autocorrelated, so a month of anomalies gives only about two independent samples.
    days_per_sample: float = 15.0
    # Minimum log-likelihood ratio from the secondary references to confirm this station shifted.
    min_support: float = 1.0


def level_shifts(
    observations: DataFrame,
    stations: DataFrame,
    search: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> DataFrame:
    """Return one row per shift, with the new level's first ``obs_date``, the size and the evidence.

    ``neighbours`` counts the near neighbours available for comparison on that date, and
    ``witnesses`` those that show the step. ``support`` is the log-likelihood ratio from the
    secondary references. If neither measure attributes the shift, it is not ``confirmed``.
    """
    return _detect_shifts(_aggregate_valid_days(observations), stations, search)


def homogenize(
    observations: DataFrame,
    stations: DataFrame,
    search: ShiftDetectionConfig = ShiftDetectionConfig(),
) -> DataFrame:
    """Return each station's daily mean temperatures, adjusted to its most recent level.

    ``shift`` is set on the first date of each new level, and ``adjustment`` is the sum of all later
    shifts. ``suspected_shift`` marks a step that could equally belong to the neighbour, and is not
    applied. Faulty readings are excluded from the means.
    """
    daily_df = _aggregate_valid_days(observations)
    is_confirmed = col("confirmed")
    shift_size = col("shift")
    shifts = _detect_shifts(daily_df, stations, search).select(
        *STATION,
        "obs_date",
        when(is_confirmed, shift_size).alias("shift"),
        when(~is_confirmed, shift_size).alias("suspected_shift"),
    )
    later_window = (
        station_window()
        .orderBy(desc("obs_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_df.drop("values")
        .join(shifts, [*STATION, "obs_date"], "left")
        .withColumn("adjustment", coalesce(F.sum("shift").over(later_window), lit(0.0)))
        .withColumn("adjusted_temperature", col("mean_temperature") + col("adjustment"))
    )


def _aggregate_valid_days(observations: DataFrame) -> DataFrame:
    # All valid temperatures fit in a two-byte smallint.
    reading = struct(col("hour").cast("tinyint"), col("temperature").cast("smallint"))
    values_by_hour = map_from_entries(collect_list(reading))
    return daily_means(
        observations, F.count("*").alias("hours"), values_by_hour.alias("values")
    )


def _detect_shifts(
    daily_df: DataFrame, stations: DataFrame, search: ShiftDetectionConfig
) -> DataFrame:
    period = floor(unix_date("obs_date") / search.period_days).alias("period")
    period_counts = daily_df.groupBy(station_id().alias("station_id"), period).count()
    active_stations = stations.join(
        period_counts.filter(col("count") >= search.min_days), "station_id"
    )
    neighbour_pairs = (
        nearest_stations(
            active_stations, search.neighbours, search.within_km, among=["period"]
        )
        .select(
            "station_id",
            "neighbour_id",
            (col("distance_km") <= search.near_km).alias("near"),
        )
        .distinct()
    )
    # Neighbours change between periods, so each day is compared with about twice as many stations.
    num_partitions = task_count(
        daily_df.sparkSession, daily_df.count() * 2 * search.neighbours
    )
    districts = assign_spatial_partitions(active_stations, num_partitions)
    segments = _replicate_segments_by_district(
        daily_df, neighbour_pairs, districts, num_partitions
    ).unionByName(
        _compute_station_anomalies(daily_df, stations, districts),
        allowMissingColumns=True,
    )
    steps = _compute_step_statistics(
        _compute_pairwise_differences(
            segments.repartitionById(num_partitions, "district")
        ),
        search,
    )
    return _suppress_non_maxima(_attribute_steps(steps, search), search)


def _compute_station_anomalies(
    daily_df: DataFrame, stations: DataFrame, districts: DataFrame
) -> DataFrame:
    """Subtract each station's seasonal normal, which acts as an additional distant neighbour."""
    normals = (
        regional_normals(daily_df, stations)
        .filter("home")
        .withColumn("station_id", station_id())
    )
    district_normals = normals.join(districts, "station_id").select(
        *STATION, "district", "seasons"
    )
    day = unix_date("obs_date")
    anomaly = col("mean_temperature") - normal_temperature()
    return (
        daily_df.join(broadcast_if_small(district_normals, weight=2), STATION)
        .groupBy(
            *STATION, "district", (day - pmod(day, lit(_SEGMENT_DAYS))).alias("start")
        )
        .agg(
            collect_list(struct(day.alias("day"), anomaly.alias("value"))).alias(
                "anomalies"
            )
        )
        .withColumn("takers", array(struct(*STATION, lit(False).alias("near"))))
        .drop(*STATION)
    )


def _replicate_segments_by_district(
    daily_df: DataFrame,
    neighbour_pairs: DataFrame,
    districts: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Replicate each segment to every ``district`` with a station that needs it.

    ``theirs`` holds the values of ``neighbour_id`` for each day from ``start``, or null. ``takers``
    lists the paired stations that also report in the segment, plus the source station itself with
    a null ``near``.
    """
    day = unix_date("obs_date")
    join_keys = ["neighbour_id", "start"]
    offset = pmod(day, lit(_SEGMENT_DAYS))
    keyed_df = daily_df.withColumns({"station_id": station_id(), "start": day - offset})
    self_pairs = districts.select("station_id", col("station_id").alias("neighbour_id"))
    all_pairs = neighbour_pairs.unionByName(self_pairs, allowMissingColumns=True).join(
        districts, "station_id"
    )
    consumers = (
        keyed_df.select(*STATION, "station_id", "start")
        .distinct()
        .join(all_pairs, "station_id")
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys, "district")
        .agg(collect_list(struct(*STATION, "near")).alias("takers"))
    )
    values_by_day = map_from_entries(collect_list(struct("offset", "values"))).alias(
        "by_day"
    )
    dense_values_sql = f"transform(sequence(0, {_SEGMENT_DAYS - 1}), day -> try_element_at(by_day, day))"
    segments = (
        keyed_df.select(*STATION, "start", offset.alias("offset"), "values")
        .withColumn("neighbour_id", station_id())
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys, *STATION)
        .agg(values_by_day)
        .select(*join_keys, expr(dense_values_sql).alias("theirs"))
    )
    return consumers.join(segments, join_keys)


def _compute_pairwise_differences(segments: DataFrame) -> DataFrame:
    """Compute the daily mean difference between each station and each of its neighbours.

    Only shared hours are compared, so the diurnal cycle cancels. ``difference`` is null on days
    with no shared hours. The output is large, so it is generated within the partition of the
    station's district and never shuffled.
    """
    is_self_pair = isnull("near")
    is_anomaly = isnotnull("pair.anomalies")
    array_columns = ("own", "theirs", "anomalies")
    own_values = first(when(is_self_pair, col("theirs")), ignorenulls=True)
    hourly_diffs_sql = "transform_values(pair.theirs, (hour, value) -> try_element_at(pair.own, hour) - value)"
    mean_diff_sql = (
        "try_divide(aggregate(gaps, 0, (total, gap) -> total + gap), size(gaps))"
    )
    return (
        segments.select("*", inline("takers"))
        .withColumn("own", own_values.over(station_window("district", "start")))
        .filter(~is_self_pair)
        .withColumns({name: coalesce(name, array()) for name in array_columns})
        .select("*", posexplode(arrays_zip(*array_columns)).alias("offset", "pair"))
        .filter(is_anomaly | (isnotnull("pair.own") & isnotnull("pair.theirs")))
        .withColumn("gaps", array_compact(map_values(expr(hourly_diffs_sql))))
        .select(
            *STATION,
            "district",
            "neighbour_id",
            "near",
            coalesce("pair.anomalies.day", col("start") + col("offset")).alias("day"),
            coalesce("pair.anomalies.value", expr(mean_diff_sql)).alias("difference"),
        )
    )


def _compute_step_statistics(
    differences: DataFrame, search: ShiftDetectionConfig
) -> DataFrame:
    """Compute Welch's t-test terms per pair and day, for the windows before and from that day."""
    pair_window = station_window("district", "neighbour_id").orderBy("day")
    powers = [col("difference") ** power for power in range(3)]

    def cumulative_sums(offset: int) -> list[Column]:
        frame = pair_window.rangeBetween(Window.unboundedPreceding, offset)
        return [coalesce(F.sum(power).over(frame), lit(0.0)) for power in powers]

    def window_stats(start: int, end: int) -> Column:
        """Derive count, mean and variance from cumulative sums, at equal cost for any window."""
        count, total, sum_squares = (
            a - b for a, b in zip(cumulative_sums(end), cumulative_sums(start - 1))
        )
        mean = try_divide(total, count)
        variance = try_divide(sum_squares - total * mean, count - 1)
        return struct(
            count.alias("days"), mean.alias("mean"), variance.alias("variance")
        )

    stats_df = differences.withColumns(
        {
            "before": window_stats(-search.window_days, -1),
            "after": window_stats(0, search.window_days - 1),
        }
    ).filter(least("before.days", "after.days") >= search.min_days)
    step = col("after.mean") - col("before.mean")
    # Readings have a resolution of one tenth of a degree, so floor the variance at 1.
    std_error = sqrt(
        sum(
            greatest(f"{name}.variance", lit(1.0)) / col(f"{name}.days")
            for name in ("before", "after")
        )
    )
    # Exclude duplicate IDs of the same site, which shift together and would mask any shift.
    is_duplicate = (
        (col("before.variance") == 0) & (col("after.variance") == 0) & (step == 0)
    )
    valid_df = stats_df.filter(~is_duplicate)
    step, std_error = (rint(value * 1e6) / 1e6 for value in (step, std_error))
    return valid_df.select(
        *STATION,
        "district",
        "day",
        "near",
        step.alias("step"),
        std_error.alias("error"),
    )


def _attribute_steps(steps: DataFrame, search: ShiftDetectionConfig) -> DataFrame:
    """Return station-days where most near neighbours show a significant step, with the evidence."""
    step = col("step")
    t_value = F.abs("step") / col("error")
    is_significant = (
        col("near")
        & (F.abs(step) >= search.min_shift)
        & (t_value >= search.min_t_value)
    )
    weight = when(~col("near"), 1 / (col("error") ** 2 * search.days_per_sample))
    shift = median(when(col("near"), step))
    # Secondary references share their weather, so cap their joint precision at the highest weight.
    secondary_step = F.sum(weight * step) / F.sum(weight)
    support = coalesce(F.max(weight) * shift * (secondary_step - shift / 2), lit(0.0))
    # Duplicate neighbours produce identical steps, so deduplicate them into a single vote.
    is_candidate = some(is_significant).over(station_window("district", "day"))
    candidates = steps.withColumn("suspect", is_candidate).filter("suspect").distinct()
    votes = candidates.groupBy(*STATION, "district", "day").agg(
        shift.alias("shift"),
        count_if("near").alias("neighbours"),
        F.abs(F.sum(when(is_significant, signum(step))))
        .cast("long")
        .alias("witnesses"),
        median(when(is_significant, t_value)).alias("t_value"),
        support.alias("support"),
    )
    net_votes = col("witnesses")
    is_confirmed = (net_votes >= search.min_witnesses) | (
        col("support") >= search.min_support
    )
    return votes.filter(2 * net_votes > col("neighbours")).withColumn(
        "confirmed", is_confirmed
    )


def _suppress_non_maxima(steps: DataFrame, search: ShiftDetectionConfig) -> DataFrame:
    """Keep the day with the strongest evidence, since a shift is also detected on nearby days."""
    ordered_window = station_window("district").orderBy("day")
    centred_window = ordered_window.rangeBetween(
        -search.window_days, search.window_days
    )
    strongest_day = max_by("day", struct("confirmed", "t_value", "day")).over(
        centred_window
    )
    return (
        steps.withColumn("strongest_day", strongest_day)
        .filter(col("day") == col("strongest_day"))
        .withColumn("obs_date", date_from_unix_date("day"))
        .select(*STATION, "obs_date", "shift", *_EVIDENCE, "confirmed")
    )
