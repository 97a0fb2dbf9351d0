"""Scenes of made-up videos, cut the same whatever the size of a chunk."""

import random

import pytest

from firewatch.operators.scenes import scene_catalog, split_scenes
from firewatch.schemas import FRAME_SCHEMA


def plain_scenes(rows, limit=45):
    """(video, scene, first, last, frames), frame by frame."""
    used = {(v, i): (h, w, p) for v, i, h, w, p in rows if p and h and w and len(p) == h * w * 3}
    out, before = [], None
    for (video, index), (h, w, pixels) in sorted(used.items()):
        new_video = not out or out[-1][0] != video
        if new_video or (h, w) != before[:2] or sum(abs(a - b) for a, b in zip(pixels, before[2])) > limit * len(pixels):
            out.append([video, 1 if new_video else out[-1][1] + 1, index, index, 0])
        out[-1][3] = index
        out[-1][4] += 1
        before = h, w, pixels
    return [tuple(s) for s in out]


@pytest.fixture(scope="module")
def frames():
    rng = random.Random(6)
    rows = []
    for video, length in ((1, 40), (2, 1), (3, 25)):
        shade = 0
        for index in range(length):
            if rng.random() < 0.2:
                shade = rng.randrange(256)
            size = (2, 1) if index % 13 == 12 else (1, 2)
            rows.append((video, index, *size, [min(255, shade + rng.randrange(30)) for _ in range(6)]))
    rows += [(1, 50, 1, 2, None), (1, 51, 1, 2, [0] * 5), (1, 90, 1, 2, rows[39][4]), (4, 0, 0, 0, []), rows[3], rows[3]]
    return [r for r in rows if r[:2] not in {(1, 7), (1, 8), (1, 9), (1, 10)}]


@pytest.mark.parametrize("chunk_frames", [1, 3, 512])
def test_scenes_cross_chunks(spark, frames, chunk_frames):
    got = split_scenes(spark.createDataFrame(frames, FRAME_SCHEMA).repartition(3), chunk_frames=chunk_frames)
    assert sorted(map(tuple, got.collect())) == plain_scenes(frames)


def test_a_difference_at_the_limit_is_no_cut(spark):
    rows = [(1, 0, 1, 1, [0, 0, 0]), (1, 1, 1, 1, [45, 45, 45]), (1, 2, 1, 1, [90, 90, 91])]
    assert split_scenes(spark.createDataFrame(rows, FRAME_SCHEMA)).count() == 2


def test_detections_count_in_the_scene_around_them(spark):
    scenes = spark.createDataFrame([(1, 1, 0, 9, 10), (1, 2, 12, 30, 5)],
                                   "video_id long, scene_no int, first_frame_idx int, last_frame_idx int, frames long")
    shown = [(1, 0, True, None), (1, 9, False, True), (1, 10, True, True), (1, 29, True, True), (2, 0, True, True)]
    detections = spark.createDataFrame(shown, "video_id long, frame_idx int, person_detected boolean, ice_cream_detected boolean")
    got = {r.scene_no: (r.person_frames, r.ice_cream_frames) for r in scene_catalog(scenes, detections, chunk_frames=4).collect()}
    assert got == {1: (1, 1), 2: (1, 1)}
