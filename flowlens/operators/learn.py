"""Flow classifiers and responder anomaly scores.

Classifiers are Spark ML pipelines over connection features of assembled
flows (ports, protocol, service, state, history, byte and packet counts,
duration). They train on earlier load days and score later ones, so the
evaluation never sees the future. Feature extraction is built-in column
expressions; training and scoring are distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions import parse_bigint, parse_decimal

CATEGORICAL = ["protocol", "service", "connection_state"]


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(-1.0))


def flow_features(flows: DataFrame) -> DataFrame:
    """Numeric and categorical features of assembled flows; the inputs are kept."""
    history = F.coalesce(F.col("history"), F.lit(""))
    numeric = {
        "f_duration": _num(parse_decimal("duration")),
        "f_orig_bytes": _num(parse_bigint("originate_bytes")),
        "f_resp_bytes": _num(parse_bigint("response_bytes")),
        "f_missed": _num(F.col("missed_bytes")),
        "f_orig_pkts": _num(F.col("originate_packets")),
        "f_orig_ip_bytes": _num(F.col("originate_ip_bytes")),
        "f_resp_pkts": _num(F.col("response_packets")),
        "f_resp_ip_bytes": _num(F.col("response_ip_bytes")),
        "f_orig_port": _num(F.col("originate_port")),
        "f_resp_port": _num(F.col("response_port")),
        "f_history_len": F.length(history).cast("double"),
        "f_resp_v6": F.coalesce(F.col("response_host").contains(":"), F.lit(False)).cast("double"),
    }
    for ch in "ShADadFfRrTt":
        # Occurrences of one history letter: plain text replace, no regex.
        numeric[f"f_hist_{ch}{'u' if ch.isupper() else 'l'}"] = F.length(history) - F.length(
            F.replace(history, F.lit(ch), F.lit(""))
        )
    out = flows
    for name, expr in numeric.items():
        out = out.withColumn(name, expr.cast("double"))
    for c in CATEGORICAL:
        out = out.withColumn(f"c_{c}", F.coalesce(F.col(c), F.lit("<null>")))
    return out


def _feature_stages(df: DataFrame) -> tuple[list, list[str]]:
    indexers = [
        StringIndexer(inputCol=f"c_{c}", outputCol=f"i_{c}", handleInvalid="keep", stringOrderType="frequencyDesc")
        for c in CATEGORICAL
    ]
    numeric = [c for c in df.columns if c.startswith("f_")]
    assembler = VectorAssembler(inputCols=numeric + [f"i_{c}" for c in CATEGORICAL], outputCol="features")
    return indexers + [assembler], numeric


def train_label_classifier(train: DataFrame, label_col: str, seed: int = 7, trees: int = 60, depth: int = 10) -> PipelineModel:
    """Fit a random forest pipeline predicting ``label_col`` from flow features."""
    featured = flow_features(train)
    stages, _ = _feature_stages(featured)
    target = StringIndexer(inputCol=label_col, outputCol="target", stringOrderType="alphabetAsc")
    # A categorical feature needs a bin for each of its values, and one for new ones.
    widest = max(featured.agg(*[F.count_distinct(f"c_{c}") for c in CATEGORICAL]).first())
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="target", numTrees=trees, maxDepth=depth, maxBins=max(128, widest + 1), seed=seed
    )
    return Pipeline(stages=stages + [target, forest]).fit(featured)


def split_by_day(flows: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Rows loaded before ``cutoff`` (training) and from ``cutoff`` on (scoring)."""
    day = F.lit(cutoff).cast("date")
    return flows.where(F.col("insert_date") < day), flows.where(F.col("insert_date") >= day)


def flow_label_classifier(
    flows: DataFrame, cutoff: str = "2026-04-15", model_path: str | None = None, metrics_path: str | None = None
) -> DataFrame:
    """Score later days' flows as Malicious or Benign with a model trained on earlier days.

    ``flows`` are assembled flows. Returns ``uid, insert_date, label,
    predicted_label, score`` with ``score`` the probability of Malicious.
    With ``model_path`` the fitted pipeline is saved for scoring new days;
    with ``metrics_path`` accuracy and ROC area on the scored days are saved.
    """
    labelled = flows.where(F.col("label").isin("Malicious", "Benign"))
    train, test = split_by_day(labelled, cutoff)
    model = train_label_classifier(train, "label")
    if model_path:
        model.write().overwrite().save(model_path)
    classes = model.stages[-2].labels  # alphabetical: Benign, Malicious
    scored = model.transform(flow_features(test))
    if "Malicious" in classes and len(classes) > 1:
        score = vector_to_array("probability")[classes.index("Malicious")]
    else:
        # Training days held a single class: every later flow gets that class.
        score = F.lit(1.0 if classes == ["Malicious"] else 0.0)
    result = scored.select(
        "uid",
        "insert_date",
        "label",
        F.when(score >= 0.5, F.lit("Malicious")).otherwise(F.lit("Benign")).alias("predicted_label"),
        score.cast("double").alias("score"),
    )
    if metrics_path:
        label_metrics(result).write.mode("overwrite").parquet(metrics_path)
    return result


def label_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy and ROC area of scored flows, one row."""
    y = (F.col("label") == "Malicious").cast("double")
    evaluated = scored.select(y.alias("y"), F.col("score"), (F.col("label") == F.col("predicted_label")).cast("double").alias("hit"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y", metricName="areaUnderROC").evaluate(evaluated)
    return evaluated.agg(F.avg("hit").alias("accuracy"), F.count(F.lit(1)).alias("rows")).withColumn(
        "roc_auc", F.lit(float(auc))
    )


def detailed_label_classifier(
    flows: DataFrame, cutoff: str = "2026-04-15", model_path: str | None = None, metrics_path: str | None = None
) -> DataFrame:
    """Predict the detailed behaviour label of malicious flows (later days, model from earlier days).

    Returns ``uid, insert_date, detailed_label, predicted_detailed_label,
    confidence``; ``confidence`` is the predicted class probability.
    """
    malicious = flows.where((F.col("label") == "Malicious") & F.col("detailed_label").isNotNull())
    train, test = split_by_day(malicious, cutoff)
    model = train_label_classifier(train, "detailed_label")
    if model_path:
        model.write().overwrite().save(model_path)
    classes = model.stages[-2].labels
    names = F.array(*[F.lit(c) for c in classes])
    scored = model.transform(flow_features(test))
    result = scored.select(
        "uid",
        "insert_date",
        "detailed_label",
        F.get(names, F.col("prediction").cast("int")).alias("predicted_detailed_label"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    if metrics_path:
        per_label_recall(result).write.mode("overwrite").parquet(metrics_path)
    return result


def per_label_recall(scored: DataFrame) -> DataFrame:
    """Per true detailed label: scored rows, correctly predicted rows and their share."""
    hit = F.col("detailed_label") == F.col("predicted_detailed_label")
    return scored.groupBy("detailed_label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("correct")
    ).withColumn("recall", F.col("correct") / F.col("rows"))


def multiclass_accuracy(scored: DataFrame) -> float:
    """Share of rows whose predicted detailed label is right."""
    ev = scored.select((F.col("detailed_label") == F.col("predicted_detailed_label")).cast("double").alias("hit"))
    return ev.agg(F.avg("hit")).first()[0]


def responder_anomaly_scores(packets: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score responder networks by how far their busiest day sits above their daily norm.

    Daily flows per network are compared with the network's mean and
    standard deviation over every day of the table's span (days without
    flows count as zero). ``score`` is the busiest day's distance from the
    mean in standard deviations, with one flow added to the deviation so a
    network seen once with a single flow does not score high; a network that
    suddenly carries heavy traffic, such as a new command server or attack
    target, does. ``anomalous`` marks
    scores at or above ``threshold``.
    """
    flows = packets.where(F.col("response_network_id").isNotNull())
    daily = flows.groupBy("response_network_id", "insert_date").agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("label") == "Malicious").alias("malicious")
    )
    span = packets.agg((F.datediff(F.max("insert_date"), F.min("insert_date")) + 1).alias("days")).scalar()
    stats = daily.groupBy("response_network_id").agg(
        F.sum("flows").alias("total"),
        F.sum(F.col("flows") * F.col("flows")).alias("total_sq"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("insert_date").alias("first_day"),
        F.max_by(F.struct("flows", "insert_date"), F.struct("flows", "insert_date")).alias("peak"),
        F.sum("malicious").alias("malicious"),
    )
    mean = F.col("total") / span
    std = F.sqrt(F.greatest(F.col("total_sq") / span - mean * mean, F.lit(0.0)))
    scored = stats.select(
        "response_network_id",
        F.col("peak.insert_date").alias("peak_day"),
        F.col("peak.flows").alias("peak_flows"),
        mean.alias("mean_daily_flows"),
        std.alias("stddev_daily_flows"),
        ((F.col("peak.flows") - mean) / (std + F.lit(1.0))).alias("score"),
        "active_days",
        "first_day",
        (F.col("malicious") / F.col("total")).alias("malicious_share"),
    )
    return scored.withColumn("anomalous", F.col("score") >= threshold)
