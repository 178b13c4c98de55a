"""Operations analyses: length of stay, volumes, census and calendar series.

Periods are the first date of the month holding the start time; classes are
lower-cased with trailing spaces removed; averages are integer sums over
counts, rounded to 4 places.  Stay-date expansion (census) emits one row
per occupied night, which grows with total bed-days, not with any one
patient, and is aggregated per date with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import day_diff, encounter_class, minute_diff, month_start, round4
from carelake.operators.versions import current_encounters


def length_of_stay(encounters: DataFrame) -> DataFrame:
    """Length of each current encounter in midnights crossed and in whole minutes."""
    cur = current_encounters(encounters, "ENCOUNTERCLASS")
    closed = F.col("STOP").isNotNull() & (F.col("STOP") >= F.col("START"))
    return cur.select(
        F.col("Id").alias("encounter_id"),
        F.col("PATIENT").alias("patient_id"),
        encounter_class("ENCOUNTERCLASS").alias("encounter_class"),
        F.when(closed, day_diff("START", "STOP")).cast("int").alias("los_days"),
        F.when(closed, minute_diff("START", "STOP")).cast("long").alias("los_minutes"),
    )


def los_by_class(los: DataFrame) -> DataFrame:
    """Stays, total and average length of stay in days per class."""
    g = los.where(F.col("los_days").isNotNull()).groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("los_days").cast("long").alias("total_los_days")
    )
    return g.select("encounter_class", "stays", "total_los_days",
                    round4(F.col("total_los_days") / F.col("stays")).alias("avg_los_days"))


def patient_volume(encounters: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Encounters and distinct patients per month and class.

    ``approximate=True`` replaces the exact distinct count by a HyperLogLog++
    estimate (``patients_approx``) whose aggregation buffer has a fixed size
    per group, for very large record sets.
    """
    cur = current_encounters(encounters, "ENCOUNTERCLASS")
    keys = [month_start("START").alias("period"), encounter_class("ENCOUNTERCLASS").alias("encounter_class")]
    if approximate:
        return cur.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("encounters"),
            F.approx_count_distinct("PATIENT", rsd).alias("patients_approx"),
        )
    return cur.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("encounters"), F.count_distinct("PATIENT").alias("patients")
    )


def los_trend(los_rows: DataFrame) -> DataFrame:
    """Average length of stay in days per admission month and class.

    ``los_rows`` are current encounters with ``START``, ``encounter_class`` and
    ``los_days``.
    """
    g = los_rows.where(F.col("los_days").isNotNull()).groupBy(
        month_start("START").alias("period"), "encounter_class"
    ).agg(F.count(F.lit(1)).alias("stays"), F.sum("los_days").alias("_t"))
    return g.select("period", "encounter_class", "stays", round4(F.col("_t") / F.col("stays")).alias("avg_los_days"))


def los_with_start(encounters: DataFrame) -> DataFrame:
    cur = current_encounters(encounters, "ENCOUNTERCLASS")
    closed = F.col("STOP").isNotNull() & (F.col("STOP") >= F.col("START"))
    return cur.select(
        "START",
        encounter_class("ENCOUNTERCLASS").alias("encounter_class"),
        F.when(closed, day_diff("START", "STOP")).cast("int").alias("los_days"),
    )


def closed_inpatient_stays(encounters: DataFrame) -> DataFrame:
    """Current inpatient encounters with an end at or after the start: admit and discharge dates."""
    cur = current_encounters(encounters, "ENCOUNTERCLASS")
    ok = (encounter_class("ENCOUNTERCLASS") == "inpatient") & F.col("STOP").isNotNull() & (
        F.col("STOP") >= F.col("START")
    )
    return cur.where(ok).select(F.to_date("START").alias("admit"), F.to_date("STOP").alias("discharge"))


def occupancy(stays: DataFrame) -> DataFrame:
    """``date, census``: stays present on each date, from admission up to (not including) discharge, with no gaps.

    Only arrivals and departures are counted, one row a date, and a running
    total gives the census, so a long stay costs no more than a short one.
    """
    nights = stays.where(F.col("discharge") > F.col("admit"))
    change = F.explode(F.array(
        F.struct(F.col("admit").alias("date"), F.lit(1).alias("by")), F.struct(F.col("discharge").alias("date"), F.lit(-1).alias("by"))
    )).alias("c")
    changes = nights.select(change).groupBy("c.date").agg(F.sum("c.by").alias("by"))
    span = nights.agg(F.min("admit").alias("lo"), F.max(F.date_sub("discharge", 1)).alias("hi"))
    days = span.where("lo is not null").select(F.explode(F.sequence("lo", "hi")).alias("date"))
    # One row for each calendar day: few enough for one running total.
    running = F.sum(F.coalesce("by", F.lit(0))).over(Window.orderBy("date"))
    return days.join(changes, "date", "left").select("date", running.alias("census"))


def daily_census(encounters: DataFrame) -> DataFrame:
    """Inpatients present, admitted and discharged on each date, with no gaps in dates."""
    stays = closed_inpatient_stays(encounters)
    admits = stays.groupBy(F.col("admit").alias("date")).agg(F.count(F.lit(1)).alias("admissions"))
    discharges = stays.groupBy(F.col("discharge").alias("date")).agg(F.count(F.lit(1)).alias("discharges"))
    out = occupancy(stays).join(admits, "date", "left").join(discharges, "date", "left")
    return out.select(
        "date", "census", F.coalesce("admissions", F.lit(0)).alias("admissions"),
        F.coalesce("discharges", F.lit(0)).alias("discharges"),
    )


def seasonal_capacity(encounters: DataFrame, spike_ratio: float = 1.1) -> DataFrame:
    """Monthly inpatient bed-days, average census, seasonal index and spike flag."""
    stays = closed_inpatient_stays(encounters)
    bed = occupancy(stays).groupBy(F.trunc("date", "month").alias("month")).agg(F.sum("census").alias("bed_days"))
    span = bed.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    m = months.join(bed, "month", "left").select("month", F.coalesce("bed_days", F.lit(0)).alias("bed_days"))
    census = F.col("bed_days") / F.dayofmonth(F.last_day("month"))
    m = m.withColumn("_census", census)
    year_mean = F.avg("_census").over(Window.partitionBy(F.year("month")))
    m = m.withColumn("_index", F.when(year_mean != 0, F.col("_census") / year_mean))
    return m.select(
        "month",
        "bed_days",
        F.round("_census", 4).alias("avg_census"),
        F.round("_index", 4).alias("seasonal_index"),
        F.coalesce(F.col("_index") >= spike_ratio, F.lit(False)).alias("is_spike"),
    )


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date")
    )
    return with_calendar_attributes(days, "date")


def with_calendar_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col)
    return df.select(
        "*",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.trunc(d, "month").alias("month_start"),
        (F.weekday(d) + 1).alias("iso_weekday"),
    )


def calendar_over(starts: list[DataFrame]) -> DataFrame:
    """The calendar spanning whole years from the earliest to the latest START of the sources."""
    bounds = None
    for s in starts:
        b = s.agg(F.min(F.to_date("START")).alias("lo"), F.max(F.to_date("START")).alias("hi"))
        bounds = b if bounds is None else bounds.unionByName(b)
    span = bounds.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).where(F.col("lo").isNotNull())
    days = span.select(
        F.explode(
            F.sequence(F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.make_date(F.year("hi"), F.lit(12), F.lit(31)))
        ).alias("date")
    )
    return with_calendar_attributes(days, "date")


def encounters_with_calendar(encounters: DataFrame, cal: DataFrame | None = None) -> DataFrame:
    """Each encounter row with the calendar attributes of its start date.

    The calendar attributes are pure functions of the date, so they are
    computed on the row itself: no join, no shuffle, and no encounter can be
    dropped or repeated.  A calendar table may be given to attach extra
    attributes; it is joined by date.
    """
    base = encounters.select(
        "Id", "PATIENT", encounter_class("ENCOUNTERCLASS").alias("class"), F.to_date("START").alias("date")
    )
    out = with_calendar_attributes(base, "date")
    if cal is None:
        return out
    extra = [c for c in cal.columns if c not in out.columns]
    if not extra:
        return out
    return out.join(cal.select("date", *extra), "date", "left")


def month_axis(spark: SparkSession, first: str, last: str) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias(
            "period"
        )
    )


def activity_series(axis: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per period of ``axis``, the row count of each source whose START falls in it (0 when none).

    Each source is aggregated to one row per month before the join, so
    sources never multiply each other.  A per-month aggregate holds at most
    one row per calendar month present in the data (under 120,000 even for
    four-digit years), so it is broadcast.  Months outside the axis fall
    away in the left join.
    """
    out = axis
    for name, df in sources.items():
        per = df.groupBy(month_start("START").alias("period")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(F.broadcast(per), "period", "left")
    return out.select("period", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in sources])


def los_quantiles(los: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of minutes per class (Greenwald-Khanna sketch)."""
    rows = los.where(F.col("los_minutes").isNotNull())
    g = rows.groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("los_minutes", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("encounter_class", "stays",
                    F.col("_q")[0].cast("long").alias("p50_minutes"), F.col("_q")[1].cast("long").alias("p90_minutes"))

