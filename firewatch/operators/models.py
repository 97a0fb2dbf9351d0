"""Models learned from event history, trained and applied as Spark ML jobs.

* ``train_threat_level_model`` / ``predict_threat_level``: a decision tree
  over categorical event attributes (action, application, destination port,
  protocol, direction, policy) predicting the threat level.
* ``traffic_baselines`` / ``score_traffic``: per source address, the mean and
  spread of bytes and packets in the history; new events are scored by how
  many standard deviations they sit from their source's baseline (or from
  the global one when the source has too little history).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THREAT_LEVELS = ["N/A", "Low", "Medium", "High"]
FEATURES = ["action", "application", "destination_port", "protocol", "direction", "policy_name"]


def _feature_frame(events: DataFrame) -> DataFrame:
    return events.select(
        "*", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(f"_f_{c}") for c in FEATURES]
    )


def train_threat_level_model(history: DataFrame, max_depth: int = 12, seed: int = 7) -> PipelineModel:
    """Fit the classifier on history rows whose level is one of the four
    known values, counted once per combination of attributes and level and
    weighted by that count. Unseen categories at prediction time get their own index."""
    features = [f"_f_{c}" for c in FEATURES]
    labelled = _feature_frame(history.filter(F.col("threat_level").isin(THREAT_LEVELS)))
    labelled = labelled.groupBy(*features, "threat_level").agg((F.count(F.lit(1)) / 2).alias("_half"))
    # Two halves of each row: a tree needs more rows than a feature has values.
    labelled = labelled.withColumn("_weight", F.explode(F.array("_half", "_half")))
    indexers = StringIndexer(
        inputCols=features,
        outputCols=[f"_i_{c}" for c in FEATURES],
        handleInvalid="keep",
    ).fit(labelled)
    bins = max(len(values) for values in indexers.labelsArray) + 1  # one for unseen values
    label = StringIndexer(inputCol="threat_level", outputCol="_label")
    assembler = VectorAssembler(inputCols=[f"_i_{c}" for c in FEATURES], outputCol="_features")
    tree = DecisionTreeClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction",
        maxDepth=max_depth, maxBins=max(bins, 2), weightCol="_weight", seed=seed,
    )
    model = Pipeline(stages=[indexers, label, assembler, tree]).fit(labelled)
    to_text = IndexToString(inputCol="_prediction", outputCol="predicted_level", labels=model.stages[1].labels)
    return PipelineModel(stages=model.stages[:1] + model.stages[2:] + [to_text])


def predict_threat_level(model: PipelineModel, events: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of each event plus ``predicted_level``."""
    return model.transform(_feature_frame(events)).select(*keep, "predicted_level")


def traffic_baselines(history: DataFrame) -> DataFrame:
    """Per source address: event count, mean and sample deviation of bytes and
    packets. One aggregation with map-side combining."""
    return (
        history.filter(F.col("source_ip").isNotNull())
        .groupBy("source_ip")
        .agg(
            F.count(F.lit(1)).alias("history_events"),
            F.avg("bytes").alias("mean_bytes"),
            F.stddev_samp("bytes").alias("sd_bytes"),
            F.avg("packets").alias("mean_packets"),
            F.stddev_samp("packets").alias("sd_packets"),
        )
    )


def score_traffic(history: DataFrame, new_events: DataFrame, keep: list[str], min_events: int = 5,
                  threshold: float = 3.0) -> DataFrame:
    """Score each new event against its source's baseline (sources with at
    least ``min_events`` history rows and a positive spread) or else the
    global baseline: z-scores of bytes and packets, ``anomaly_score`` the
    larger absolute one, ``is_anomaly`` when it reaches ``threshold``."""
    per_source = traffic_baselines(history).filter(
        (F.col("history_events") >= min_events) & (F.col("sd_bytes") > 0) & (F.col("sd_packets") > 0)
    )
    overall = history.agg(
        F.avg("bytes").alias("g_mean_bytes"), F.stddev_samp("bytes").alias("g_sd_bytes"),
        F.avg("packets").alias("g_mean_packets"), F.stddev_samp("packets").alias("g_sd_packets"),
    ).first()
    joined = new_events.join(per_source, "source_ip", "left")
    own = F.col("history_events").isNotNull()

    def z(value: str, mean: str, sd: str, g_mean: float, g_sd: float):
        m = F.when(own, F.col(mean)).otherwise(F.lit(g_mean))
        s = F.when(own, F.col(sd)).otherwise(F.lit(g_sd))
        return F.when(s > 0, (F.col(value) - m) / s)

    scored = joined.select(
        *keep,
        F.when(own, F.lit("source")).otherwise(F.lit("global")).alias("baseline"),
        z("bytes", "mean_bytes", "sd_bytes", overall["g_mean_bytes"], overall["g_sd_bytes"]).alias("z_bytes"),
        z("packets", "mean_packets", "sd_packets", overall["g_mean_packets"], overall["g_sd_packets"]).alias("z_packets"),
    )
    score = F.greatest(F.abs("z_bytes"), F.abs("z_packets"))
    return scored.withColumn("anomaly_score", score).withColumn(
        "is_anomaly", F.coalesce(F.col("anomaly_score") >= threshold, F.lit(False))
    )
