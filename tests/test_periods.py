"""Users of any period from merged sets, and forecasts; on made-up rows."""

import datetime as dt
import random

from firewatch.operators.forecast import forecast_week, forecast_with_review
from firewatch.operators.period_users import add_users, users_by_period

UTC = dt.timezone.utc
VISITS = "location string, timestamp timestamp, user_id string"


def starts(t):
    day = t.replace(hour=0, minute=0)
    return {"hour": t.replace(minute=0), "day": day, "week": day - dt.timedelta(days=day.weekday()), "month": day.replace(day=1)}


def test_users_of_each_period_after_several_loads(spark, tmp_path):
    rng = random.Random(4)
    begin = dt.datetime(2024, 5, 30, tzinfo=UTC)
    rows = [(rng.choice(["A", "B", None]), begin + dt.timedelta(minutes=rng.randrange(9000)),
             rng.choice([None, *(f"u{i}" for i in range(300))])) for _ in range(1500)]
    rows.append(("empty", begin, None))
    store = str(tmp_path / "users")
    for load in (rows[:700], rows[700:], rows[700:]):  # the last load comes twice
        add_users(spark.createDataFrame(load, VISITS), store)
    expected = {}
    for place, t, user in rows:
        for period, start in starts(t).items():
            expected.setdefault((place, period, start), set()).update([user] if user else [])
    got = {(r.location, r.period, r.period_start.astimezone(UTC)): r.users for r in users_by_period(spark, store).collect()}
    assert got == {key: len(users) for key, users in expected.items()}


def weekly_threats(weeks, start):
    """Busy mornings at one site, one quiet site, and noise."""
    rng = random.Random(8)
    hours = [start - dt.timedelta(hours=h) for h in range(-167, weeks * 168 + 1)]
    busy = [("busy", h, max(0, (20 if 7 <= h.hour < 12 else 3) + rng.randrange(-3, 4))) for h in hours]
    return [r for r in busy if r[2]] + [("quiet", start - dt.timedelta(hours=200), 1)]


def test_forecast_beats_last_week_and_ignores_later_rows(spark):
    start = dt.datetime(2024, 5, 25, tzinfo=UTC)
    rows = weekly_threats(8, start)
    table = spark.createDataFrame(rows, "site string, hour timestamp, threats long")
    known = table.filter(table.hour < start)
    got = {(r.site, r.hour.astimezone(UTC)): r.forecast for r in forecast_week(table, start).collect()}
    assert got == {(r.site, r.hour.astimezone(UTC)): r.forecast for r in forecast_week(known, start).collect()}
    assert len(got) == 2 * 168 and min(got.values()) >= 0
    counts = {(s, h): n for s, h, n in rows}
    hours = [start + dt.timedelta(hours=h) for h in range(168)]
    error = sum((got["busy", h] - counts.get(("busy", h), 0)) ** 2 for h in hours)
    last_week = sum((counts.get(("busy", h - dt.timedelta(days=7)), 0) - counts.get(("busy", h), 0)) ** 2 for h in hours)
    assert error <= 0.75 * last_week


def test_review_has_actual_counts_and_the_coming_week_none(spark):
    start = dt.datetime(2024, 6, 1, tzinfo=UTC)
    rows = [("a", start - dt.timedelta(days=20), 2), ("a", start - dt.timedelta(hours=1), 5), ("new", start - dt.timedelta(hours=1), 1)]
    got = forecast_with_review(spark.createDataFrame(rows, "site string, hour timestamp, threats long"), start).collect()
    assert {r.site for r in got} == {"a"} and len(got) == 336
    assert sum(r.actual for r in got if r.hour.astimezone(UTC) < start) == 5
    assert all(r.actual is None for r in got if r.hour.astimezone(UTC) >= start)
    assert forecast_week(spark.createDataFrame([], "site string, hour timestamp, threats long"), start).isEmpty()
