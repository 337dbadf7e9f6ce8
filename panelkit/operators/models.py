"""Learned predictions over the run log: which runs will fail, and how long runs take.

Only what is known when a run opens is used: its task, open time and the
status it was opened with, plus per-task statistics learned from earlier
runs.  Training and scoring are Spark ML pipelines (gradient-boosted trees)
over DataFrames.  The last training month is held out to check the model
against the plain per-task baseline; the model is kept only when it is at
least as good there, otherwise the baseline itself is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators import runlog as R

CUTOFF = dt.date(2024, 3, 1)
HOLDOUT = dt.date(2024, 2, 1)
FEATURES = ["open_status", "hour", "dow", "task_share", "task_hour_share", "task_open_share"]


def open_features(runs: DataFrame, current: DataFrame) -> DataFrame:
    """One row per run: fields known at open time, and its final outcome."""
    opened = runs.dropDuplicates(["log_id"]).select(
        "log_id", "log_task_id", "log_dt_time", F.col("status_flag").alias("open_status"))
    final = current.select("log_id", F.col("status_flag").alias("final_status"), "closed_at")
    return (opened.join(final, "log_id")
            .withColumn("hour", F.hour("log_dt_time")).withColumn("dow", F.weekday("log_dt_time"))
            .withColumn("failed", (F.col("final_status") == R.STARTED_OR_FAILED).cast("double")))


#: Each of the some 400 passes over the training rows starts a task per partition, which outweighs the work on fewer rows.
ROWS_PER_PARTITION = 50_000
OPEN_FIELDS = ["log_task_id", "open_status", "hour", "dow"]
SHARE_KEYS = {"task_share": ["log_task_id"], "task_hour_share": ["log_task_id", "hour"], "task_open_share": ["log_task_id", "open_status"]}


def _counted(runs: DataFrame, *extra: str) -> DataFrame:
    """Runs alike in their open-time fields and outcome as one row, with their number as its weight."""
    return runs.groupBy(*OPEN_FIELDS, "failed", *extra).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _shares(train: DataFrame, prior_weight: float = 5.0) -> dict[str, DataFrame]:
    """Smoothed shares of failed runs per task, task-hour and task-open-status, learned from ``train``."""
    failed, weight = F.sum(F.col("failed") * F.col("weight")), F.sum("weight")
    overall = train.agg(failed / weight).first()[0] or 0.0
    return {name: train.groupBy(*keys).agg(((failed + F.lit(prior_weight * overall)) / (weight + prior_weight)).alias(name))
            for name, keys in SHARE_KEYS.items()}


def _with_shares(df: DataFrame, shares: dict[str, DataFrame], default: float) -> DataFrame:
    for name, table in shares.items():
        df = df.join(table, SHARE_KEYS[name], "left").withColumn(name, F.coalesce(F.col(name), F.lit(default)))
    return df


def _auc(scored: DataFrame, score: str) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="failed", weightCol="weight", metricName="areaUnderROC")
    return ev.evaluate(scored)


def _fit_failure(train: DataFrame):
    shares = _shares(train)
    table = _with_shares(train, shares, 0.0).coalesce(train.count() // ROWS_PER_PARTITION + 1)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             GBTClassifier(labelCol="failed", featuresCol="features", weightCol="weight", maxIter=40, maxDepth=4,
                                           seed=7)]).fit(table)
    return shares, model


def _score_failure(df: DataFrame, shares, model) -> DataFrame:
    table = _with_shares(df, shares, 0.0)
    return model.transform(table).withColumn("p_model", vector_to_array("probability")[1])


def run_failure_model(runs: DataFrame, current: DataFrame, cutoff: dt.date = CUTOFF,
                      holdout: dt.date = HOLDOUT) -> DataFrame:
    """Probability that each run from ``cutoff`` on ends failed, learned from earlier runs."""
    data = open_features(runs, current)
    scoring = data.filter(F.col("log_dt_time") >= F.lit(cutoff))
    past = data.filter(F.col("log_dt_time") < F.lit(cutoff)).withColumn("held_out", F.col("log_dt_time") >= F.lit(holdout))
    past = _counted(past, "held_out").cache()
    # model selection on the last month before the cutoff
    shares, model = _fit_failure(past.filter("NOT held_out"))
    checked = _score_failure(past.filter("held_out"), shares, model).cache()
    use_model = _auc(checked, "p_model") >= _auc(checked, "task_share")
    shares, model = _fit_failure(past)
    if use_model:
        scored, p = _score_failure(scoring, shares, model), F.col("p_model")
    else:
        scored, p = _with_shares(scoring, {"task_share": _shares(past, prior_weight=0.0)["task_share"]}, 0.0), F.col("task_share")
    return scored.select("log_id", F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).cast("double").alias("p_fail"))


def duration_examples(runs: DataFrame, current: DataFrame) -> DataFrame:
    """Closed runs of at least a second, with open-time features and log duration."""
    d = R.run_durations(current).filter(F.col("duration_seconds") >= 1).select("log_id", "duration_seconds")
    return (open_features(runs, current).join(d, "log_id")
            .withColumn("log_duration", F.log("duration_seconds")))


def median(col: str, accuracy: int = 100_000):
    """Median as the mean of the two middle values; exact for groups of up to ``accuracy`` rows.

    Two bounded sketches, one from each end, instead of sorting a group in one task.
    """
    lower = F.percentile_approx(F.col(col), 0.5, accuracy)
    upper = -F.percentile_approx(-F.col(col), 0.5, accuracy)
    return (lower + upper) / 2


def _medians(train: DataFrame) -> tuple[DataFrame, float]:
    per_task = train.groupBy("log_task_id").agg(F.log(median("duration_seconds")).alias("task_med"))
    overall = train.agg(F.log(median("duration_seconds"))).first()[0]
    return per_task, overall


def _baseline(df: DataFrame, per_task: DataFrame, overall: float) -> DataFrame:
    return (df.join(per_task, "log_task_id", "left")
            .withColumn("task_med", F.coalesce(F.col("task_med"), F.lit(overall))))


DURATION_FEATURES = ["open_status", "hour", "dow", "task_med"]
MARGIN = 0.01


def _fit_duration(train: DataFrame):
    per_task, overall = _medians(train)
    table = _baseline(train, per_task, overall)
    model = Pipeline(stages=[VectorAssembler(inputCols=DURATION_FEATURES, outputCol="features"),
                             GBTRegressor(labelCol="log_duration", featuresCol="features", lossType="absolute",
                                          maxIter=40, maxDepth=4, seed=7)]).fit(table)
    return per_task, overall, model


def _mae(df: DataFrame, pred: str) -> float:
    return df.agg(F.avg(F.abs(F.col(pred) - F.col("log_duration")))).collect()[0][0] or 0.0


def run_duration_model(runs: DataFrame, current: DataFrame, cutoff: dt.date = CUTOFF,
                       holdout: dt.date = HOLDOUT) -> DataFrame:
    """Predicted seconds for every closed run (of at least a second) from ``cutoff`` on."""
    data = duration_examples(runs, current)
    past = data.filter(F.col("log_dt_time") < F.lit(cutoff)).cache()
    scoring = data.filter(F.col("log_dt_time") >= F.lit(cutoff))
    fit_part = past.filter(F.col("log_dt_time") < F.lit(holdout))
    check_part = past.filter(F.col("log_dt_time") >= F.lit(holdout))
    per_task, overall, model = _fit_duration(fit_part)
    checked = model.transform(_baseline(check_part, per_task, overall)).cache()
    # keep the trees only when they clearly beat the per-task median on the held-out month
    use_model = _mae(checked, "prediction") <= (1 - MARGIN) * _mae(checked, "task_med")
    per_task, overall, model = _fit_duration(past)
    scored = model.transform(_baseline(scoring, per_task, overall))
    pred = F.col("prediction") if use_model else F.col("task_med")
    return scored.select("log_id", F.exp(pred).cast("double").alias("predicted_seconds"))
