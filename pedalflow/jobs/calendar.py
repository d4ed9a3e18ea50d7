"""Jobs expanding requested date ranges into periods and feed file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.functions import calendar
from pedalflow.jobs.common import period_requests


def period_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's periods, or one row naming why the request is invalid."""
    return calendar.period_calendar(period_requests(spark, tables_dir))


def period_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed URL, landing path and label of every valid period."""
    requests = period_requests(spark, tables_dir)
    cal = calendar.period_calendar(requests, keep=("url_template",))
    return calendar.period_manifest(cal)


# DuckDB: requests validated in order, then expanded from the start date.
PERIOD_CALENDAR_SQL = """
WITH p AS (
  SELECT request_id, step, unit,
    CASE WHEN pattern = 'yyyy/MM' AND regexp_full_match(range_from, '\\d{4}/(0[1-9]|1[0-2])')
           THEN CAST(replace(range_from, '/', '-') || '-01' AS DATE)
         WHEN pattern = 'yyyy-MM-dd' AND regexp_full_match(range_from, '\\d{4}-\\d{2}-\\d{2}')
           THEN try_cast(range_from AS DATE) END AS f,
    CASE WHEN range_until IS NULL THEN CAST(current_date AS DATE)
         WHEN pattern = 'yyyy/MM' AND regexp_full_match(range_until, '\\d{4}/(0[1-9]|1[0-2])')
           THEN CAST(replace(range_until, '/', '-') || '-01' AS DATE)
         WHEN pattern = 'yyyy-MM-dd' AND regexp_full_match(range_until, '\\d{4}-\\d{2}-\\d{2}')
           THEN try_cast(range_until AS DATE) END AS u
  FROM period_requests),
e AS (
  SELECT *, CASE WHEN f IS NULL OR u IS NULL THEN 'bad_bound'
                 WHEN unit IS NULL OR unit NOT IN ('months', 'days') THEN 'bad_unit'
                 WHEN step IS NULL OR step < 1 THEN 'bad_step'
                 WHEN f > u THEN 'reversed' END AS error
  FROM p),
ok AS (
  SELECT request_id, unit, step, f, u,
    CASE WHEN unit = 'months' THEN (year(u) - year(f)) * 12 + month(u) - month(f) ELSE date_diff('day', f, u) END // step AS n
  FROM e WHERE error IS NULL)
SELECT request_id, CAST(CASE WHEN unit = 'months' THEN f + to_months(CAST(k * step AS INT))
                             ELSE f + CAST(k * step AS INT) END AS DATE) AS period, NULL::VARCHAR AS error
FROM ok, range(0, n + 1) r(k)
WHERE CASE WHEN unit = 'months' THEN f + to_months(CAST(k * step AS INT)) ELSE f + CAST(k * step AS INT) END <= u
UNION ALL
SELECT request_id, NULL, error FROM e WHERE error IS NOT NULL
"""

PERIOD_MANIFEST_SQL = f"""
SELECT c.request_id, period, replace(url_template, '%s', strftime(period, '%Y/%m')) AS url,
       strftime(period, '%Y/%m') || '.json' AS landing_path, strftime(period, '%Y%m') AS label
FROM ({PERIOD_CALENDAR_SQL}) c JOIN period_requests r USING (request_id)
WHERE error IS NULL
"""
