"""The threat-level model reaches the accuracy bar on held-out history, and
traffic scores flag an event far from its source's baseline."""

import datetime as dt

from pyspark.sql import functions as F

from firewatch.operators.models import predict_threat_level, score_traffic, train_threat_level_model
from firewatch.schemas import EVENT_SCHEMA
from firewatch.sources.tables import read_input


def test_classifier_held_out_accuracy(spark, data_dir):
    events = read_input(spark, f"{data_dir}/sf0.01", "fw_events").withColumn("_k", F.xxhash64("source_ip", "timestamp", "bytes") % 5)
    train, test = events.filter("_k != 0"), events.filter("_k = 0 and threat_level in ('N/A', 'Low', 'Medium', 'High')")
    model = train_threat_level_model(train.drop("_k"))
    pred = predict_threat_level(model, test.drop("_k"), ["threat_level"])
    acc = pred.filter("threat_level = predicted_level").count() / pred.count()
    assert acc >= 0.7
    assert {r[0] for r in pred.select("predicted_level").distinct().collect()} <= {"N/A", "Low", "Medium", "High"}


def test_traffic_scores(spark):
    # Made-up traffic history and new events for the test.
    t0 = dt.datetime(2024, 1, 1)

    def ev(src, nbytes, packets, minute):
        return (t0 + dt.timedelta(minutes=minute), src, "d", 1, 443, "TCP", "ALLOW", nbytes, packets, "1s",
                "Rule 1", "RULE-100", "P", "FW1", "INBOUND", "SSH", "u", "L", "Low", "N/A", None)

    history = spark.createDataFrame(
        [ev("a", 100 + (i % 3), 10 + (i % 2), i) for i in range(20)] + [ev("b", 5000, 50, i) for i in range(2)], EVENT_SCHEMA
    )
    new = spark.createDataFrame([ev("a", 101, 10, 100), ev("a", 900, 10, 101), ev("c", 100, 10, 102)], EVENT_SCHEMA)
    got = {r.bytes: r for r in score_traffic(history, new, ["source_ip", "bytes"]).collect()}
    assert not got[101].is_anomaly and got[101].baseline == "source"
    assert got[900].is_anomaly
    assert got[100].baseline == "global"
