"""Splitting videos into scenes where the picture changes abruptly.

Frames are compared with the one before them. A long video is never gathered in
one task: frames meet in chunks of successive indices, and only the first and
last frame of each chunk are compared across chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firewatch.functions.pixels import frame_is_valid
from firewatch.plans.workspace import Rounds

#: Mean absolute difference of pixel values above which a frame starts a scene.
NEW_SCENE = 45
#: Frame indices in a chunk.
CHUNK_FRAMES = 512


def looks_new(frame: Column, before: Column, limit: int = NEW_SCENE) -> Column:
    """Whether a frame (height, width, pixels) starts a scene after ``before``, which may be NULL."""
    apart = F.zip_with(frame["pixels"], before["pixels"], lambda a, b: F.abs(a.cast("long") - b))
    total = F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, d: sum_ + d)
    return (
        F.when(before.isNull(), True)
        .when((frame["height"] != before["height"]) | (frame["width"] != before["width"]), True)
        .otherwise(F.coalesce(total > F.size(frame["pixels"]) * limit, F.lit(False)))
    )


def split_scenes(frames: DataFrame, limit: int = NEW_SCENE, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """(video_id, scene_no, first_frame_idx, last_frame_idx, frames) of every scene.

    Only valid frames with at least one pixel count, once per index; others leave no gap.
    """
    chunk = F.floor(F.col("frame_idx") / chunk_frames).alias("chunk")
    usable = frames.where(frame_is_valid() & (F.size("pixels") > 0)).select(
        "video_id", "frame_idx", chunk, F.struct("height", "width", "pixels").alias("frame"))
    in_chunk = Window.partitionBy("video_id", "chunk").orderBy("frame_idx")
    once = usable.withColumn("copy_of", F.lag("frame_idx").over(in_chunk)).where("copy_of is null or copy_of != frame_idx")
    near = once.withColumns({"before": F.lag("frame").over(in_chunk), "next_idx": F.lead("frame_idx").over(in_chunk)})
    # Pixels leave the chunk only with its first and last frame.
    marked = near.select(
        "video_id", "chunk", "frame_idx",
        F.when(F.col("before").isNotNull(), looks_new(F.col("frame"), F.col("before"), limit)).alias("starts"),
        F.when(F.col("before").isNull(), F.col("frame")).alias("first"),
        F.when(F.col("next_idx").isNull(), F.col("frame")).alias("last"))
    marked = Rounds(frames.sparkSession, "scenes").keep(marked)

    chunks = Window.partitionBy("video_id").orderBy("chunk")
    edges = marked.groupBy("video_id", "chunk").agg(
        F.count_if("starts").alias("inner"), F.first("first", True).alias("first"), F.first("last", True).alias("last"))
    edges = edges.withColumn("opens", looks_new(F.col("first"), F.lag("last").over(chunks), limit))
    scenes_before = F.sum(F.col("inner") + F.col("opens").cast("int")).over(chunks.rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select("video_id", "chunk", (F.coalesce(scenes_before, F.lit(0)) + F.col("opens").cast("int")).alias("at_first"))

    scene_no = F.col("at_first") + F.coalesce(F.count_if("starts").over(in_chunk), F.lit(0))
    numbered = marked.select("video_id", "chunk", "frame_idx", "starts").join(edges, ["video_id", "chunk"])
    return numbered.withColumn("scene_no", scene_no.cast("int")).groupBy("video_id", "scene_no").agg(
        F.min("frame_idx").alias("first_frame_idx"), F.max("frame_idx").alias("last_frame_idx"), F.count("*").alias("frames"))


def scene_catalog(scenes: DataFrame, detections: DataFrame, chunk_frames: int = CHUNK_FRAMES) -> DataFrame:
    """Scenes with the number of sampled frames in them that show a person or ice cream.

    Scenes and frames meet by chunks of indices, so a long video is spread too.
    """
    shown = detections.where("person_detected or ice_cream_detected").withColumn(
        "chunk", F.floor(F.col("frame_idx") / chunk_frames))
    ends = [F.floor(F.col(c) / chunk_frames) for c in ("first_frame_idx", "last_frame_idx")]
    spans = scenes.select("video_id", "scene_no", "first_frame_idx", "last_frame_idx", F.explode(F.sequence(*ends)).alias("chunk"))
    counts = spans.join(shown, ["video_id", "chunk"]).where("frame_idx between first_frame_idx and last_frame_idx").groupBy(
        "video_id", "scene_no").agg(F.count_if("person_detected").alias("person_frames"),
                                    F.count_if("ice_cream_detected").alias("ice_cream_frames"))
    return scenes.join(counts, ["video_id", "scene_no"], "left").fillna(0, ["person_frames", "ice_cream_frames"])
