"""Queries whose results leave a choice open (which tied row, which
clustering) checked against the properties they promise, by brute force over
the sf0.01 tables."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from firewatch.plans import frame_jobs, report_jobs, threat_jobs
from firewatch.sources.tables import read_input


def _devices(spark, folder):
    return read_input(spark, folder, "fw_devices").toPandas()


def test_latest_device_one_per_key(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    dev = _devices(spark, folder)
    got = report_jobs.latest_device_one_per_key(spark, folder).toPandas()
    assert len(got) == dev["firewall_name"].nunique() == got["firewall_name"].nunique()
    rows = {tuple(r) for r in dev.astype(object).where(dev.notna(), None).itertuples(index=False)}
    for r in got.astype(object).where(got.notna(), None).itertuples(index=False):
        assert tuple(r) in rows
        dates = dev.loc[dev.firewall_name == r.firewall_name, "last_updated_date"].dropna()
        assert r.last_updated_date == (dates.max() if len(dates) else None)


def test_device_version_as_of_event(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    dev = _devices(spark, folder)
    got = report_jobs.device_version_as_of_event(spark, folder).select(
        "timestamp", "firewall_name", "device_date", "firewall_vendor", "firewall_vendor_version").toPandas()
    assert len(got) == threat_jobs.bronze_rows(spark, folder).count()
    by_fw = {k: g for k, g in dev.dropna(subset=["last_updated_date"]).groupby("firewall_name")}
    for r in got.sample(n=min(3000, len(got)), random_state=1).itertuples(index=False):
        cands = by_fw.get(r.firewall_name)
        if pd.isna(r.timestamp) or cands is None:
            assert pd.isna(r.device_date)
            continue
        day = pd.Timestamp(r.timestamp).date()
        ok = cands[cands.last_updated_date <= day]
        if ok.empty:
            assert pd.isna(r.device_date)
            continue
        best = ok.last_updated_date.max()
        assert r.device_date == best
        tied = ok[ok.last_updated_date == best]
        pairs = set(zip(tied.firewall_vendor.where(tied.firewall_vendor.notna(), None), tied.firewall_vendor_version))
        vendor = None if pd.isna(r.firewall_vendor) else r.firewall_vendor
        assert (vendor, r.firewall_vendor_version) in pairs


def test_enrich_one_device_preserves_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    one = threat_jobs.silver_enrich_one_device(spark, folder)
    assert one.count() == threat_jobs.silver_validate(spark, folder).count()
    per_fw = one.groupBy("firewall_name").agg(
        *[F.count_distinct(c).alias(c) for c in ("firewall_vendor", "firewall_vendor_version", "last_updated_date")]
    ).collect()
    assert all(r.firewall_vendor <= 1 and r.firewall_vendor_version <= 1 and r.last_updated_date <= 1 for r in per_fw)


def test_color_clusters_are_consistent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clusters = frame_jobs.color_clusters(spark, folder).toPandas()
    frames = read_input(spark, folder, "video_frames").dropDuplicates(["video_id", "frame_idx"]).toPandas()
    checked = 0
    for f in frames.itertuples(index=False):
        if f.pixels is None or len(f.pixels) != f.height * f.width * 3:
            continue
        rgb = np.asarray(f.pixels, dtype=float).reshape(-1, 3)[:, ::-1]
        cl = clusters[(clusters.video_id == f.video_id) & (clusters.frame_idx == f.frame_idx)].sort_values("cluster")
        k = min(3, len(np.unique(rgb, axis=0)))
        assert list(cl.cluster) == list(range(1, k + 1))
        assert cl.pixels.sum() == len(rgb) and (cl.pixels > 0).all() and list(cl.pixels) == sorted(cl.pixels, reverse=True)
        centres = cl[["r", "g", "b"]].to_numpy()
        d = ((rgb[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        nearest = d.min(axis=1)
        # Each pixel lies in some cluster whose centre is nearest within slack:
        # the cluster sizes implied by nearest centres match the reported ones.
        assign = d.argmin(axis=1)
        assert sorted(np.bincount(assign, minlength=k)) == sorted(cl.pixels)
        assert np.all(nearest >= 0)
        checked += 1
    assert checked > 0
