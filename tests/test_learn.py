"""Classifiers meet their quality bar on held-out later days."""

from __future__ import annotations

from flowlens.operators import enrich, learn
from flowlens.sources.tables import read_table


def test_flow_label_classifier_quality(spark, medium, scratch):
    flows = enrich.assemble_flows(
        read_table(spark, medium, "packets"),
        read_table(spark, medium, "originate_packets"),
        read_table(spark, medium, "response_packets"),
    )
    scored = learn.flow_label_classifier(flows, model_path=f"{scratch}/model", metrics_path=f"{scratch}/metrics").cache()
    metrics = spark.read.parquet(f"{scratch}/metrics").first()
    assert metrics["accuracy"] >= 0.9 and metrics["roc_auc"] >= 0.9
    assert scored.where("insert_date < date'2026-04-15'").count() == 0
    assert scored.where("score < 0 or score > 1").count() == 0
    from pyspark.ml import PipelineModel

    assert PipelineModel.load(f"{scratch}/model") is not None


def test_anomaly_scores_flag_a_burst(spark):
    import datetime as dt

    rows = []
    for d in range(30):
        day = dt.date(2026, 3, 1) + dt.timedelta(days=d)
        rows += [("1", "240.0.1", "Malicious", day)] * 5
        if d == 20:
            rows += [("2", "240.0.9", "Malicious", day)] * 200
    packets = spark.createDataFrame(rows, "uid string, response_network_id string, label string, insert_date date")
    got = {r["response_network_id"]: r for r in learn.responder_anomaly_scores(packets).collect()}
    assert got["240.0.9"]["anomalous"] and not got["240.0.1"]["anomalous"]
    assert got["240.0.9"]["peak_day"] == dt.date(2026, 3, 21)


def test_single_class_training_days_still_score(spark, small):
    from pyspark.sql import functions as F

    flows = enrich.assemble_flows(
        read_table(spark, small, "packets"),
        read_table(spark, small, "originate_packets"),
        read_table(spark, small, "response_packets"),
    )
    # Keep only malicious flows before the cut-off, so training sees one class.
    one_class = flows.where((F.col("insert_date") >= F.lit("2026-04-15").cast("date")) | (F.col("label") == "Malicious"))
    scored = learn.flow_label_classifier(one_class)
    assert scored.where("score != 1.0 or predicted_label != 'Malicious'").count() == 0
    assert scored.count() == one_class.where("insert_date >= date'2026-04-15' and label in ('Malicious', 'Benign')").count()


def test_detailed_classifier_reports_recall(spark, medium, scratch):
    flows = enrich.assemble_flows(
        read_table(spark, medium, "packets"),
        read_table(spark, medium, "originate_packets"),
        read_table(spark, medium, "response_packets"),
    )
    scored = learn.detailed_label_classifier(flows, metrics_path=f"{scratch}/metrics").cache()
    assert learn.multiclass_accuracy(scored) >= 0.8
    recall = {r["detailed_label"]: r for r in spark.read.parquet(f"{scratch}/metrics").collect()}
    assert sum(r["rows"] for r in recall.values()) == scored.count()
    assert all(0.0 <= r["recall"] <= 1.0 for r in recall.values())
