"""Period calendars and the monthly file manifest.

A request names a range of dates in a pattern (``yyyy/MM`` or ``yyyy-MM-dd``),
a step count and a unit (``months`` or ``days``). The calendar lists the
periods ``from + k * step`` that are not after ``until``. Month steps are
counted from the start date, so 31 January steps to 29 February and 31 March
rather than drifting. Each request is validated as a row: invalid requests
give one row with the reason instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_PATTERN = "yyyy/MM"
DAY_PATTERN = "yyyy-MM-dd"
UNITS = ("months", "days")


def _parse_bound(text: Column, pattern: Column) -> Column:
    """Date of a bound written exactly in its pattern, else null (no trimming)."""
    month = F.when(
        text.rlike(r"^\d{4}/(0[1-9]|1[0-2])\z"),
        F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 6, 2), F.lit("-01")).try_cast("date"),
    )
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
    return F.when(pattern == MONTH_PATTERN, month).when(pattern == DAY_PATTERN, day)


def utc_today() -> Column:
    """The current date in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.current_timestamp()) / 86400).cast("int"))


def period_calendar(
    requests: DataFrame,
    *,
    id_col: str = "request_id",
    from_col: str = "range_from",
    until_col: str = "range_until",
    pattern_col: str = "pattern",
    step_col: str = "step",
    unit_col: str = "unit",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Expand each request into ``(request_id, period, error)`` rows.

    Checks, in order: ``bad_bound``, ``bad_unit``, ``bad_step``, ``reversed``.
    A null ``until`` means today (UTC). Valid rows have a null error.
    """
    start = _parse_bound(F.col(from_col), F.col(pattern_col))
    until = F.when(F.col(until_col).isNull(), utc_today()).otherwise(
        _parse_bound(F.col(until_col), F.col(pattern_col))
    )
    step = F.col(step_col)
    unit = F.col(unit_col)
    staged = requests.select(
        F.col(id_col).alias("request_id"),
        start.alias("_from"),
        until.alias("_until"),
        step.alias("_step"),
        unit.alias("_unit"),
        *keep,
    )
    error = (
        F.when(F.col("_from").isNull() | F.col("_until").isNull(), F.lit("bad_bound"))
        .when(~F.col("_unit").isin(*UNITS) | F.col("_unit").isNull(), F.lit("bad_unit"))
        .when(F.col("_step").isNull() | (F.col("_step") < 1), F.lit("bad_step"))
        .when(F.col("_from") > F.col("_until"), F.lit("reversed"))
    )
    staged = staged.withColumn("error", error)
    # Only valid rows reach sequence(), so a bad step can never loop or throw.
    months = F.sequence(F.col("_from"), F.col("_until"), F.make_ym_interval(F.lit(0), F.col("_step")))
    days = F.sequence(F.col("_from"), F.col("_until"), F.make_dt_interval(F.col("_step")))
    periods = F.when(F.col("error").isNull(), F.when(F.col("_unit") == "months", months).otherwise(days)).otherwise(
        F.array(F.lit(None).cast("date"))
    )
    return staged.select(
        "request_id", F.explode(periods).alias("period"), "error", *keep
    )


def period_manifest(calendar: DataFrame, *, template_col: str = "url_template") -> DataFrame:
    """Feed URL, landing path (``yyyy/MM.json``) and label (``yyyyMM``) per valid period."""
    label = F.date_format("period", "yyyy/MM")
    return calendar.where(F.col("error").isNull()).select(
        "request_id",
        "period",
        F.replace(F.col(template_col), F.lit("%s"), label).alias("url"),
        F.concat(label, F.lit(".json")).alias("landing_path"),
        F.date_format("period", "yyyyMM").alias("label"),
    )
