"""Generated events and devices stay in their domains, pass validation and do
not depend on partitioning."""

import datetime as dt

from firewatch.operators.flatten import flatten_users
from firewatch.operators.quality import split_valid, with_parsed_date
from firewatch.sources.landing import with_time_partitions
from firewatch.sources.synth import synth_devices, synth_events


def test_events_domains_and_validity(spark):
    ev = synth_events(spark, 2000, seed=3)
    rows = ev.collect()
    assert len(rows) == 2000
    for r in rows[:200]:
        assert 1024 <= r.source_port <= 65535 and r.destination_port in (80, 443, 8080)
        assert 100 <= r.bytes <= 10000 and 1 <= r.packets <= 100 and r.duration.endswith("s")
        assert (r.threat_description == "N/A") == (r.threat_level == "N/A")
        assert r.user == r.users[0].user_id and len(r.users) == 1
        assert dt.datetime(2024, 1, 1) <= r.timestamp < dt.datetime(2024, 1, 31)
    valid, bad = split_valid(with_parsed_date(flatten_users(with_time_partitions(ev))))
    assert bad.count() == 0 and valid.count() == 2000


def test_generation_is_partition_independent(spark):
    a = synth_events(spark, 500, seed=1).collect()
    b = synth_events(spark, 500, seed=1).repartition(7).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    d1 = synth_devices(spark, 300, keys=20, seed=2).collect()
    d2 = synth_devices(spark, 300, keys=20, seed=2).coalesce(1).collect()
    assert sorted(map(repr, d1)) == sorted(map(repr, d2))


def test_device_domains(spark):
    rows = synth_devices(spark, 1000, keys=100, seed=5).collect()
    import re

    assert {r.firewall_name for r in rows} <= {f"FW{i}" for i in range(1, 101)}
    for r in rows:
        assert re.fullmatch(r"[A-Z]{2}\.[0-9]\.[0-9]", r.firewall_vendor_version)
        assert 365 <= (r.do_not_use_after_date - r.last_updated_date).days <= 1825
        assert dt.date(2019, 6, 30) <= r.last_updated_date <= dt.date(2024, 6, 30)
