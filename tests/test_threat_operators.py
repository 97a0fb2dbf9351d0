"""Golden rows for the threat operators: a hand-built day of events and
devices exercising hour edges, multi-user events, failing rules, ties and
unknown firewalls. All names and addresses are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from firewatch.functions.columns import parse_partition_date
from firewatch.operators import devices as D
from firewatch.operators.flatten import blank_hour23_dates, flatten_users, flatten_users_outer
from firewatch.operators.quality import expect_or_drop, failure_counts, split_valid, with_parsed_date
from firewatch.schemas import DEVICE_SCHEMA, EVENT_SCHEMA, SILVER_COLUMNS
from firewatch.sources.landing import bad_lines, good_events, with_time_partitions

S = "Suspicious Activity Detected"


def _user(u):
    return (u, f"Name {u}", f"{u}@example.test", "Analyst", "IT")


def _event(ts, port, fw, loc, desc, users):
    t = dt.datetime.fromisoformat(ts)
    return (t, "10.0.0.1", "192.0.2.1", port, 443, "TCP", "ALLOW", 100, 1, "5s", "Rule 1", "RULE-100",
            "Standard Access", fw, "INBOUND", "SSH", "a", loc, "Low", desc,
            None if users is None else [_user(u) for u in users])


EVENTS = [
    _event("2024-01-01 10:05:00", 1024, "FW1", "Office-1", S, ["a"]),
    _event("2024-01-01 10:59:59", 65535, "FW1", "Office-1", S, ["a", "b"]),
    _event("2024-01-01 11:00:00", 70000, "FW1", "Office-1", S, ["a"]),
    _event("2024-01-01 11:30:00", 2000, "FW1", "Office-1", "N/A", ["a"]),
    _event("2024-01-01 23:10:00", 2000, "FW1", "Remote", S, ["a"]),
    _event("2024-01-07 09:00:00", 2000, "FW2", "Remote", S, ["a"]),
    _event("2024-01-08 09:00:00", 2000, "FW9", "Remote", S, ["a"]),
    _event("2024-01-08 09:10:00", 0, "FW1", "Remote", S, ["a"]),
    _event("2024-01-08 09:20:00", None, "FW1", "Remote", S, ["a"]),
    _event("2024-01-08 09:30:00", 2000, "FW1", "Remote", S, []),
    _event("2024-01-08 09:40:00", 2000, "FW1", "Remote", S, None),
    _event("2024-02-01 00:00:00", 2000, "FW1", "Office-2", None, ["a"]),
    _event("2024-02-29 12:00:00", 2000, "FW1", "Office-2", S, ["a"]),
]

DEVICES = [
    ("FW1", "Old", "AA.1.0", dt.date(2022, 1, 1), dt.date(2023, 1, 1)),
    ("FW1", "New", "AA.2.0", dt.date(2023, 1, 1), dt.date(2026, 1, 1)),
    ("FW2", "TieA", "BB.1.0", dt.date(2023, 6, 1), dt.date(2026, 6, 1)),
    ("FW2", "TieB", "BB.1.1", dt.date(2023, 6, 1), dt.date(2026, 6, 1)),
    ("FW3", "Undated", "CC.1.0", None, None),
]


@pytest.fixture(scope="module")
def bronze(spark):
    return with_time_partitions(spark.createDataFrame(EVENTS, EVENT_SCHEMA))


@pytest.fixture(scope="module")
def devices(spark):
    return spark.createDataFrame(DEVICES, DEVICE_SCHEMA)


def test_flatten_counts(bronze):
    assert flatten_users(bronze).count() == 12
    assert flatten_users_outer(bronze).count() == 14


def test_flatten_outer_missing_fields_are_null(bronze):
    row = flatten_users_outer(bronze).filter("user_id = 'b'").first()
    assert row.user_name == "Name b" and row.user_city is None and row.user_location is None


def test_split_valid_counts_and_rules(bronze):
    flat = with_parsed_date(flatten_users(bronze))
    valid, bad = split_valid(flat)
    assert (valid.count(), bad.count()) == (10, 2)
    assert sorted(r.failed_rules for r in bad.collect()) == [["valid_source_port"], ["valid_source_port"]]
    valid2, bad2 = split_valid(with_parsed_date(flatten_users(blank_hour23_dates(bronze))))
    assert (valid2.count(), bad2.count()) == (9, 3)


def test_latest_devices(devices):
    assert D.latest_devices(devices).count() == 4
    one = D.latest_devices(devices, ties="one")
    assert one.count() == 3
    assert one.filter("firewall_name = 'FW1'").first().firewall_vendor == "New"


def test_enrich_counts(bronze, devices):
    valid, _ = split_valid(with_parsed_date(flatten_users(bronze)))
    assert D.enrich_with_devices(valid, D.latest_devices(devices)).count() == 11
    assert D.enrich_with_devices(valid, D.latest_devices(devices, ties="one")).count() == 10


def test_streaming_chain_counts(bronze, devices):
    kept = expect_or_drop(flatten_users_outer(bronze))
    assert kept.count() == 12
    assert D.enrich_with_devices(kept, D.latest_devices(devices), ["firewall_vendor"]).count() == 13
    counts = {r.rule: r.failed_rows for r in failure_counts(flatten_users_outer(bronze)).collect()}
    assert counts == {"valid_partition_date": 0, "valid_source_port": 2}


@pytest.mark.parametrize(
    "text, expected",
    [("02292024", dt.date(2024, 2, 29)), (" ", None), ("", None), (None, None), ("02302024", None),
     ("13012024", None), ("1012024", None), ("010120245", None)],
)
def test_parse_partition_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_partition_date("s")).first()[0] == expected


def test_week_start(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2025, 1, 1),)], "d date")
    assert [r[0] for r in df.select(F.trunc("d", "week")).collect()] == [dt.date(2024, 1, 1), dt.date(2024, 12, 30)]


def test_landing_parse_good_and_bad(spark):
    # Made-up landed lines, some deliberately corrupt.
    lines = [
        ('{"timestamp": "2024-06-01T06:20', 1),
        ('{"timestamp": "2024-06-01T06:20:00Z", "source_port": 9999999999}', 2),
        ('{"timestamp": "nope", "source_port": 5}', 3),
        ('{"timestamp": "", "source_port": 5}', 4),
        ('{"timestamp": "2024-13-45T99:00:00Z"}', 5),
        ('{"timestamp": "2024-06-01T06:20:00"}', 6),
        ("", 7),
        ('{"timestamp": "2024-06-01T06:20:00.509Z", "source_port": 7, "extra": 1, "users": [{"user_id": "x", "city": "c"}]}', 8),
        ('{"source_port": 8}', 9),
        ('{"timestamp": null, "users": "abc"}', 10),
    ]
    df = spark.createDataFrame(lines, "value string, line_no int")
    bad = sorted(r.line_no for r in bad_lines(df, keep=["line_no"]).collect())
    assert bad == [1, 2, 3, 4, 5, 6, 7, 10]
    good = good_events(df, extra=["line_no"]).orderBy("line_no").collect()
    assert [g.line_no for g in good] == [8, 9]
    assert good[0].timestamp == dt.datetime(2024, 6, 1, 6, 20, 0, 509000)
    assert good[0].users[0].user_id == "x" and good[0].partition_date == "06012024" and good[0].partition_hour == "06"
    assert good[1].timestamp is None and good[1].partition_date is None


def test_location_threat_trend_trailing_days(spark):
    from firewatch.operators.reports import location_threat_trend

    days = ["2024-01-01 10:00:00", "2024-01-01 11:00:00", "2024-01-03 09:00:00", "2024-01-08 09:00:00", "2024-01-09 09:00:00"]
    rows = [_event(d, 2000, "FW1", "Remote", S, ["a"]) for d in days] + [_event("2024-01-02 09:00:00", 2000, "FW1", "Remote", "N/A", ["a"])]
    df = with_time_partitions(spark.createDataFrame(rows, EVENT_SCHEMA))
    got = {str(r.event_date): (r.threats, r.threats_7d) for r in location_threat_trend(df).collect()}
    assert got == {"2024-01-01": (2, 2), "2024-01-03": (1, 3), "2024-01-08": (1, 2), "2024-01-09": (1, 3)}
