"""Events judged by what happened around them, on made-up rows at the limits."""

import datetime as dt

from firewatch.operators.proximity import allowed_after_blocks, users_at_two_sites
from firewatch.schemas import EVENT_SCHEMA

NOON = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def at(minutes, seconds=0):
    return NOON + dt.timedelta(minutes=minutes, seconds=seconds)


def events(spark, rows):
    """Events of (time, source, action, port); other fields are NULL."""
    names = EVENT_SCHEMA.fieldNames()
    full = [{"timestamp": t, "source_ip": s, "action": a, "destination_port": p} for t, s, a, p in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], EVENT_SCHEMA)


def test_allowed_after_blocks_counts_one_hour_back(spark):
    blocks = [(at(m), "a", "BLOCK", 80) for m in (-60, -30, -1)]
    rows = blocks + [
        (at(0), "a", "ALLOW", 80),  # sees the block exactly an hour earlier
        (at(0), "a", "ALLOW", 443),  # another event at the same instant
        (at(0, 1), "a", "ALLOW", 80),  # the first block is now too old
        (at(0), "b", "ALLOW", 80),  # never blocked
        (at(0), None, "ALLOW", 80),
        (None, "a", "ALLOW", 80),
    ]
    got = allowed_after_blocks(events(spark, rows)).select("destination_port", "blocked_before", "first_blocked").collect()
    assert sorted((r[0], r[1]) for r in got) == [(80, 3), (443, 3)]
    assert {r[2].astimezone(dt.timezone.utc) for r in got} == {at(-60)}


def test_copies_and_simultaneous_blocks_do_not_count(spark):
    rows = [(at(-5), "a", "BLOCK", 80)] * 3 + [(at(-4), "a", "BLOCK", 80), (at(0), "a", "BLOCK", 80), (at(0), "a", "ALLOW", 80)]
    assert allowed_after_blocks(events(spark, rows)).isEmpty()
    more = rows + [(at(-5), "a", "BLOCK", 443), (at(0), "a", "ALLOW", 80)]
    assert [r.blocked_before for r in allowed_after_blocks(events(spark, more)).collect()] == [3]


def test_users_at_two_sites_within_ten_minutes(spark):
    midnight = 12 * 60
    rows = [
        ("u", at(0), "Office-1"), ("u", at(0), "Office-1"), ("u", at(10), " office-2 "),  # exactly ten minutes apart
        ("u", at(20, 1), "Office-1"),  # too late for the visit before
        ("v", at(0), "Office-1"), ("v", at(1), " OFFICE-1"),  # one site
        ("w", at(midnight - 1), "Office-1"), ("w", at(midnight + 1), "Remote"),  # both sides of midnight
        ("x", at(0), "Office-1"), ("x", at(1), "  "), ("x", at(2), None),  # no second site
        (None, at(0), "Office-1"), (None, at(0), "Remote"),
    ]
    silver = spark.createDataFrame([(*r, r[1].date()) for r in rows], "user_id string, timestamp timestamp, location string, parsed_date date")
    got = {(r.user_id, r.event_date.day): (r.conflicting_events, r.sites) for r in users_at_two_sites(silver).collect()}
    assert got == {("u", 1): (3, 2), ("w", 1): (1, 1), ("w", 2): (1, 1)}
