"""Delivery predictions: will a ticket be done by sprint end, how long will
it take to resolve, and how many hours will a team log in its next report.

Models are Spark ML pipelines trained on the canonical tables. Uploads (not
tickets) are split into training and held-out sets, so a held-out sprint is
never seen in training; every ticket gets a prediction and its split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlens.functions import project_of
from sprintlens.operators import resolution, summary
from sprintlens.plans.dataset import ReportData

HELD_OUT_SHARE = 0.2
SEED = 7
EARLY_DAYS = 7
HALF_WEIGHT_AGE = 6  # reports after which one counts half as much in a forecast


def upload_split(data: ReportData, held_out: float = HELD_OUT_SHARE, seed: int = SEED) -> DataFrame:
    """(upload_id, split): accepted uploads split by a hash of their id, the same on every run."""
    draw = F.pmod(F.xxhash64("upload_id", F.lit(seed)), F.lit(1000))
    return data.accepted.select("upload_id", F.when(draw < int(held_out * 1000), "test").otherwise("train").alias("split"))


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


def ticket_features(data: ReportData) -> DataFrame:
    """One row per End ticket of an upload with a status column: label and features.

    Early work is what was logged on the ticket in the first days of the
    upload's work period. A few entries are dated weeks before the sprint, so
    the period starts at the 5th percentile of the entries' days.
    """
    day = F.unix_date(F.col("work_date").cast("date"))
    dated = data.worklogs.where(F.col("work_date").isNotNull()).withColumn("day", day)
    starts = dated.groupBy("upload_id").agg(F.floor(F.percentile("day", 0.05)).alias("first_day"))
    early = (
        dated.join(starts, "upload_id")
        .where((F.col("day") >= F.col("first_day")) & (F.col("day") < F.col("first_day") + EARLY_DAYS))
        .groupBy("upload_id", "issue_key")
        .agg(F.sum("hours").alias("early_hours"), F.count("*").alias("early_entries"))
    )
    planned = data.start_issues.select("upload_id", "issue_key").distinct().withColumn("planned", F.lit(1.0))
    return (
        data.end_issues.where(F.col("has_status"))
        .join(early, ["upload_id", "issue_key"], "left")
        .join(planned, ["upload_id", "issue_key"], "left")
        .select(
            "upload_id",
            "row_no",
            "issue_key",
            F.col("done").cast("double").alias("label"),
            F.coalesce(F.col("issue_type"), F.lit("none")).alias("issue_type"),
            F.coalesce(F.lower("priority"), F.lit("none")).alias("priority"),
            F.coalesce(F.col("original_estimate") / 3600.0, F.lit(0.0)).alias("estimate_hours"),
            F.col("original_estimate").isNull().cast("double").alias("no_estimate"),
            F.coalesce(F.col("early_hours"), F.lit(0.0)).alias("early_hours"),
            F.coalesce(F.col("early_entries"), F.lit(0)).cast("double").alias("early_entries"),
            F.coalesce(F.col("planned"), F.lit(0.0)).alias("planned"),
        )
    )


def ticket_done_classifier(data: ReportData) -> DataFrame:
    """Probability that each sprint ticket is done by sprint end (logistic regression)."""
    rows = data.saved(ticket_features(data).join(upload_split(data), "upload_id"))  # every fitted stage reads them
    numeric = ["estimate_hours", "no_estimate", "early_hours", "early_entries", "planned"]
    pipeline = Pipeline(
        stages=_categorical(["issue_type", "priority"])
        + [
            VectorAssembler(inputCols=["issue_type_vec", "priority_vec", *numeric], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.1),
        ]
    )
    model = pipeline.fit(rows.where(F.col("split") == "train"))
    return model.transform(rows).select(
        "upload_id",
        "row_no",
        "issue_key",
        "split",
        F.col("label").cast("boolean").alias("done"),
        vector_to_array("probability")[1].alias("p_done"),
        (F.col("prediction") == 1.0).alias("predicted_done"),
    )


def resolution_features(data: ReportData) -> DataFrame:
    """Scrum tickets with descriptive features and, once resolved, their resolution days."""
    resolved = resolution.resolution_time_scrum(data).select("upload_id", "row_no", "resolution_days")
    return data.end_issues.join(resolved, ["upload_id", "row_no"], "left").select(
        "upload_id",
        "row_no",
        "issue_key",
        F.col("resolution_days").alias("label"),
        F.coalesce(project_of("issue_key"), F.lit("none")).alias("project"),
        F.coalesce(F.lower("priority"), F.lit("none")).alias("priority"),
        F.coalesce(F.col("issue_type"), F.lit("none")).alias("issue_type"),
        F.coalesce(F.col("original_estimate") / 3600.0, F.lit(0.0)).alias("estimate_hours"),
    )


def resolution_days_model(data: ReportData) -> DataFrame:
    """Predicted resolution days of every ticket, learnt from the resolved ones
    (gradient-boosted trees); ``resolution_days`` is null for open tickets. A few
    tickets take very long, so the trees fit the logarithm of the days."""
    rows = resolution_features(data).join(upload_split(data), "upload_id").withColumn("log_days", F.log1p(F.greatest("label", F.lit(0.0))))
    rows = data.saved(rows)  # every fitted stage reads them
    pipeline = Pipeline(
        stages=_categorical(["project", "priority", "issue_type"])
        + [
            VectorAssembler(
                inputCols=["project_vec", "priority_vec", "issue_type_vec", "estimate_hours"], outputCol="features"
            ),
            GBTRegressor(labelCol="log_days", maxIter=20, maxDepth=3, minInstancesPerNode=20, seed=SEED),
        ]
    )
    model = pipeline.fit(rows.where((F.col("split") == "train") & F.col("label").isNotNull()))
    return model.transform(rows).select(
        "upload_id", "row_no", "issue_key", "split", F.col("label").alias("resolution_days"), F.expm1("prediction").alias("predicted_days")
    )


def sprint_hours_forecast(data: ReportData) -> DataFrame:
    """Each team's logged hours for its next report: the least-squares trend of all
    its reports, older ones weighing less, extended one report ahead (their weighted
    mean when there are fewer than three). Of a file uploaded again, the newest counts."""
    uploads = data.accepted.select("upload_id", "team", "file_name", "uploaded_at")
    newest_copy = Window.partitionBy("team", "file_name").orderBy(F.desc("uploaded_at"), F.desc("upload_id"))
    uploads = uploads.withColumn("copy", F.row_number().over(newest_copy)).where("copy = 1 or file_name is null")
    reports = summary.kpi_summary(data).join(uploads, "upload_id")
    newest_first = Window.partitionBy("team").orderBy(F.desc("uploaded_at"), F.desc("upload_id"))
    # x = -age puts the newest report at -1; the next report sits at x = 0.
    x, y = -F.row_number().over(newest_first).cast("double"), F.col("logged_hours")
    weighed = reports.withColumn("x", x).withColumn("w", F.pow(F.lit(0.5), (-F.col("x") - 1) / HALF_WEIGHT_AGE))
    sums = weighed.groupBy("team").agg(
        F.count("*").alias("n_used"),
        F.avg(y).alias("mean_logged_hours"),
        F.max_by(F.struct("uploaded_at", "logged_hours"), F.struct("uploaded_at", "upload_id")).alias("last"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mx"),
        (F.sum(F.col("w") * y) / F.sum("w")).alias("my"),
        (F.sum(F.col("w") * F.col("x") * F.col("x")) / F.sum("w")).alias("mxx"),
        (F.sum(F.col("w") * F.col("x") * y) / F.sum("w")).alias("mxy"),
    )
    slope = (F.col("mxy") - F.col("mx") * F.col("my")) / (F.col("mxx") - F.col("mx") * F.col("mx"))
    forecast = F.when(F.col("n_used") >= 3, F.col("my") - slope * F.col("mx")).otherwise(F.col("my"))
    return sums.select(
        "team",
        F.col("n_used").alias("n_reports"),
        F.col("last.uploaded_at").alias("last_uploaded_at"),
        F.col("last.logged_hours").alias("last_logged_hours"),
        "mean_logged_hours",
        forecast.alias("forecast_hours"),
    )
