"""Named frame-tagging jobs. Each takes (spark, folder) with these tables as
``<name>.parquet`` in ``folder``:

``video_frames``   decoded frames: video_id, frame_idx, height, width, pixels (B, G, R)
``frame_scores``   the image model's class scores per frame
``class_labels``   names of the score positions
``color_palette``  named colours, ordered
"""

from __future__ import annotations

import sys
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pyspark import cloudpickle

from firewatch.operators import frames as V
from firewatch.operators.scenes import scene_catalog, split_scenes
from firewatch.plans.workspace import new_workspace
from firewatch.schemas import FRAME_KEY
from firewatch.sources.tables import read_input

# Ship this module's functions to Python workers by value, so tasks run
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def frame_sampling_plan(spark: SparkSession, folder: str) -> DataFrame:
    return V.sampling_plan(_t(spark, folder, "video_frames"))


def sample_frames(spark: SparkSession, folder: str) -> DataFrame:
    return V.sample_frames(_t(spark, folder, "video_frames"))


def bgr_to_rgb(spark: SparkSession, folder: str) -> DataFrame:
    return V.bgr_to_rgb(_t(spark, folder, "video_frames"))


def resize_frames(spark: SparkSession, folder: str) -> DataFrame:
    return V.resize_frames(V.sample_frames(_t(spark, folder, "video_frames")))


def colour_profile_model():
    """A small deterministic image model standing in for the caller's network:
    scores 120 classes from an 8 x 8 grid of mean colours through a fixed
    random projection and a softmax. Built once per Python worker."""
    rng = np.random.default_rng(7)
    weights = rng.standard_normal((8 * 8 * 3, 120)).astype(np.float32) / 64.0

    def predict(batch: np.ndarray) -> np.ndarray:
        n = batch.shape[0]
        pooled = batch.reshape(n, 8, 28, 8, 28, 3).mean(axis=(2, 4)).reshape(n, -1) / 255.0
        logits = pooled @ weights
        logits -= logits.max(axis=1, keepdims=True)
        e = np.exp(logits)
        return (e / e.sum(axis=1, keepdims=True)).astype(np.float32)

    return predict


def score_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled frames resized and scored by the stand-in colour model."""
    return V.score_frames(V.sample_frames(_t(spark, folder, "video_frames")), colour_profile_model)


def top_k_labels(spark: SparkSession, folder: str) -> DataFrame:
    return V.top_k_labels(_t(spark, folder, "frame_scores"), _t(spark, folder, "class_labels"))


def flag_labels(spark: SparkSession, folder: str) -> DataFrame:
    scores = _t(spark, folder, "frame_scores")
    top = V.top_k_labels(scores, _t(spark, folder, "class_labels"))
    keys = scores.filter("scores is not null").select(*FRAME_KEY).distinct()
    return V.flag_labels(top, keys)


def dominant_color(spark: SparkSession, folder: str) -> DataFrame:
    return V.dominant_color(_t(spark, folder, "video_frames"))


def nearest_color(spark: SparkSession, folder: str) -> DataFrame:
    colours = V.dominant_color(_t(spark, folder, "video_frames"))
    return V.nearest_color(colours, _t(spark, folder, "color_palette"))


def color_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return V.color_clusters(_t(spark, folder, "video_frames"))


def detect_labels(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Flags per sampled frame. The number of frames processed per video is
    written to ``report``, or to the job's workspace."""
    detections, processed = V.detect_labels(
        _t(spark, folder, "video_frames"), _t(spark, folder, "frame_scores"), _t(spark, folder, "class_labels")
    )
    processed.write.parquet(report or f"{new_workspace(spark, 'detect_labels')}/frames_processed")
    return detections


def detect_labels_and_color(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """``detect_labels`` with the dominant colour of ice-cream frames."""
    out, processed = V.detect_labels_and_color(
        _t(spark, folder, "video_frames"),
        _t(spark, folder, "frame_scores"),
        _t(spark, folder, "class_labels"),
        _t(spark, folder, "color_palette"),
    )
    processed.write.parquet(report or f"{new_workspace(spark, 'detect_labels_and_color')}/frames_processed")
    return out


def video_detection_summary(spark: SparkSession, folder: str) -> DataFrame:
    frames = _t(spark, folder, "video_frames")
    detections, _ = V.detect_labels(frames, _t(spark, folder, "frame_scores"), _t(spark, folder, "class_labels"))
    return V.video_detection_summary(frames, detections)


def video_scene_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The scenes of every video, with the sampled frames in them that show a
    person or ice cream."""
    frames = _t(spark, folder, "video_frames")
    detections, _ = V.detect_labels(frames, _t(spark, folder, "frame_scores"), _t(spark, folder, "class_labels"))
    return scene_catalog(split_scenes(frames), detections)


def video_color_summary(spark: SparkSession, folder: str) -> DataFrame:
    return V.video_color_summary(detect_labels_and_color(spark, folder))
