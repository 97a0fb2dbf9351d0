"""Frame operators on small frames built here, checked against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from firewatch.operators import frames as V
from firewatch.schemas import FRAME_SCHEMA

PALETTE = [(1, "lemon", 255, 247, 0), (2, "red velvet", 130, 0, 0), (3, "yellow", 255, 255, 0), (4, "black", 0, 0, 0)]


def _frames(spark, lengths):
    rows = [(vid, i, 1, 1, [0, 0, 0]) for vid, n in enumerate(lengths) for i in range(n)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_sampling_plan_and_sample(spark):
    lengths = [20, 39, 59, 399, 400, 1010, 19]
    frames = _frames(spark, lengths)
    plan = {r.video_id: (r.frames, r.target, r.step) for r in V.sampling_plan(frames).collect()}
    assert [plan[v][2] for v in range(7)] == [20, 39, 29, 21, 20, 20, 19]
    sampled = {r.video_id: r["count"] for r in V.sample_frames(frames).groupBy("video_id").count().collect()}
    assert [sampled[v] for v in range(7)] == [1, 1, 3, 19, 20, 51, 1]


def test_sample_dedups_and_keeps_invalid(spark):
    rows = [(0, 0, 2, 2, None), (0, 0, 2, 2, None), (0, 1, 2, 2, [1, 2, 3])]
    out = V.sample_frames(spark.createDataFrame(rows, FRAME_SCHEMA)).collect()
    assert [(r.frame_idx, r.pixels) for r in out] == [(0, None)]


def test_bgr_to_rgb(spark):
    rows = [(0, 0, 1, 2, [1, 2, 3, 4, 5, 6]), (0, 1, 2, 2, [1, 2, 3]), (0, 2, 1, 1, None)]
    out = {r.frame_idx: r.pixels for r in V.bgr_to_rgb(spark.createDataFrame(rows, FRAME_SCHEMA)).collect()}
    assert out == {0: [3, 2, 1, 6, 5, 4], 1: None, 2: None}


def test_dominant_and_nearest_color(spark):
    rows = [(0, 0, 1, 2, [0, 0, 255, 0, 0, 0]), (0, 1, 1, 1, [0, 251, 255]), (0, 2, 1, 1, [1, 2])]
    colours = V.dominant_color(spark.createDataFrame(rows, FRAME_SCHEMA))
    palette = spark.createDataFrame(PALETTE, "ordinal int, name string, r int, g int, b int")
    got = {r.frame_idx: (r.r, r.g, r.b, r.color_name) for r in V.nearest_color(colours, palette).collect()}
    assert got == {0: (127, 0, 0, "red velvet"), 1: (255, 251, 0, "yellow")}


def test_top_k_and_flags(spark):
    scores = spark.createDataFrame(
        [(0, 0, [0.1, 0.5, 0.5, 0.2, float("nan"), 0.0, 0.3]), (0, 1, None), (0, 2, [0.9])],
        "video_id bigint, frame_idx int, scores array<float>",
    )
    labels = spark.createDataFrame([(0, "ice_cream"), (1, "person"), (2, "Person"), (3, "x")], "class_id int, label string")
    top = V.top_k_labels(scores, labels)
    got = [(r.rank, r.class_id) for r in top.filter("frame_idx = 0").orderBy("rank").collect()]
    assert got == [(1, 4), (2, 1), (3, 2), (4, 6), (5, 3)]
    keys = scores.filter("scores is not null").select("video_id", "frame_idx")
    flags = {r.frame_idx: (r.person_detected, r.ice_cream_detected) for r in V.flag_labels(top, keys).collect()}
    assert flags == {0: (True, False), 2: (False, True)}


def test_resize_matches_numpy(spark):
    rng = np.random.default_rng(1)
    px = rng.integers(0, 256, size=3 * 4 * 3).tolist()
    frames = spark.createDataFrame([(0, 0, 3, 4, px), (0, 1, 3, 4, px[:5])], FRAME_SCHEMA)
    out = {r.frame_idx: r.pixels for r in V.resize_frames(frames, side=6).collect()}
    assert out[1] is None
    img = np.array(px, dtype=np.float64).reshape(3, 4, 3)[:, :, ::-1]
    y, x = 2, 5
    sy = min(max((y + 0.5) * 3 / 6 - 0.5, 0), 2)
    sx = min(max((x + 0.5) * 4 / 6 - 0.5, 0), 3)
    y0, x0 = int(np.floor(sy)), int(np.floor(sx))
    y1, x1 = min(y0 + 1, 2), min(x0 + 1, 3)
    fy, fx = sy - y0, sx - x0
    want = (img[y0, x0] * (1 - fx) + img[y0, x1] * fx) * (1 - fy) + (img[y1, x0] * (1 - fx) + img[y1, x1] * fx) * fy
    got = np.array(out[0]).reshape(6, 6, 3)[y, x]
    assert np.allclose(got, want, atol=1e-3)


def test_color_clusters_properties(spark):
    rng = np.random.default_rng(2)
    centres = np.array([[250, 10, 10], [10, 250, 10], [10, 10, 250]])
    rgb = np.concatenate([c + rng.integers(-5, 6, size=(30, 3)) for c in centres]).clip(0, 255)
    bgr = rgb[:, ::-1].ravel().tolist()
    frames = spark.createDataFrame([(0, 0, 9, 10, bgr), (0, 1, 1, 2, [5, 5, 5, 5, 5, 5])], FRAME_SCHEMA)
    out = V.color_clusters(frames).orderBy("frame_idx", "cluster").collect()
    main = [r for r in out if r.frame_idx == 0]
    assert len(main) == 3 and sum(r.pixels for r in main) == 90
    found = sorted((round(r.r), round(r.g), round(r.b)) for r in main)
    for f, c in zip(found, sorted(map(tuple, centres.tolist()))):
        assert np.abs(np.array(f) - np.array(c)).max() <= 6
    single = [r for r in out if r.frame_idx == 1]
    assert [(r.cluster, r.pixels) for r in single] == [(1, 2)]


def test_score_frames_with_model(spark):
    frames = spark.createDataFrame([(0, 0, 2, 2, [10] * 12), (0, 1, 2, 2, None)], FRAME_SCHEMA)

    def make():
        def predict(batch):
            return np.stack([batch.mean(axis=(1, 2, 3)), np.zeros(len(batch))], axis=1).astype(np.float32)

        return predict

    out = {r.frame_idx: r.scores for r in V.score_frames(frames, make).collect()}
    assert out[1] is None and out[0][0] == pytest.approx(10.0)


def test_distinct_frames_keeps_one_row_per_key(spark):
    rows = [(0, 0, 1, 1, [1, 2, 3]), (0, 0, 1, 1, [1, 2, 3]), (0, 1, 1, 1, None), (1, 0, 1, 1, [4, 5, 6]),
            (1, 0, 1, 1, [4, 5, 6]), (1, 0, 1, 1, [4, 5, 6]), (1, 1, 1, 1, [7, 8, 9])]
    out = V.distinct_frames(spark.createDataFrame(rows, FRAME_SCHEMA)).collect()
    assert sorted((r.video_id, r.frame_idx, r.pixels) for r in out) == [
        (0, 0, [1, 2, 3]), (0, 1, None), (1, 0, [4, 5, 6]), (1, 1, [7, 8, 9])]
