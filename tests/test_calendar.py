import datetime as dt

from pedalflow.functions.calendar import period_calendar, period_manifest

REQUESTS = [
    (1, "2018/09", "2021/04", "yyyy/MM", 1, "months"),
    (2, "2024/02", "2024/02", "yyyy/MM", 1, "months"),
    (3, "2024-02-27", "2024-03-02", "yyyy-MM-dd", 2, "days"),
    (4, "2024-01-31", "2024-04-30", "yyyy-MM-dd", 1, "months"),
    (5, "2024/04", "2024/01", "yyyy/MM", 1, "months"),
    (6, "2024/01", "2024/03", "yyyy/MM", 0, "months"),
    (7, "2024/01", "2024/03", "yyyy/MM", 1, "weeks"),
    (8, "2023/13", "2024/02", "yyyy/MM", 1, "months"),
    (9, " 2023/02 ", "2023/05", "yyyy/MM", 1, "months"),
    (10, "2023/05", "2023/08", "yyyy/MM", 1, "Months"),
    (11, "2024/01", "2024/03", "yyyy/MM", -1, "months"),
    (12, "2023-03-01", "2023/05", "yyyy/MM", 1, "months"),
]


def _calendar(spark):
    df = spark.createDataFrame(
        REQUESTS, "request_id long, range_from string, range_until string, pattern string, step int, unit string"
    )
    rows = period_calendar(df).collect()
    out = {}
    for r in rows:
        out.setdefault(r.request_id, []).append((r.period, r.error))
    return out


def test_calendar(spark):
    cal = _calendar(spark)
    assert len(cal[1]) == 32
    assert cal[2] == [(dt.date(2024, 2, 1), None)]
    assert [p for p, _ in cal[3]] == [dt.date(2024, 2, 27), dt.date(2024, 2, 29), dt.date(2024, 3, 2)]
    assert [p for p, _ in cal[4]] == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31), dt.date(2024, 4, 30)]
    assert cal[5] == [(None, "reversed")]
    assert cal[6] == [(None, "bad_step")]
    assert cal[7] == [(None, "bad_unit")]
    assert cal[8] == [(None, "bad_bound")]
    assert cal[9] == [(None, "bad_bound")]
    assert cal[10] == [(None, "bad_unit")]
    assert cal[11] == [(None, "bad_step")]
    assert cal[12] == [(None, "bad_bound")]


def test_open_ended_range_runs_to_today(spark):
    df = spark.createDataFrame([(1, "2024/01", None, "yyyy/MM", 1, "months")],
                               "request_id long, range_from string, range_until string, pattern string, step int, unit string")
    periods = [r.period for r in period_calendar(df).collect()]
    today = dt.datetime.now(dt.timezone.utc).date()
    assert periods[0] == dt.date(2024, 1, 1)
    assert periods[-1] <= today and (today.year, today.month) == (periods[-1].year, periods[-1].month)


def test_manifest(spark):
    df = spark.createDataFrame(
        [(1, "2024-02-27", "2024-03-02", "yyyy-MM-dd", 2, "days", "https://feeds.example/%s.json")],
        "request_id long, range_from string, range_until string, pattern string, step int, unit string, url_template string",
    )
    rows = period_manifest(period_calendar(df, keep=("url_template",))).collect()
    assert [(r.url, r.landing_path, r.label) for r in rows] == [
        ("https://feeds.example/2024/02.json", "2024/02.json", "202402"),
        ("https://feeds.example/2024/02.json", "2024/02.json", "202402"),
        ("https://feeds.example/2024/03.json", "2024/03.json", "202403"),
    ]
