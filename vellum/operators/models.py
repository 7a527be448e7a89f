"""Learned scores over the archive: quarantine risk of landing files, order-total anomalies.

Both are Spark ML pipelines: features are built with column expressions, the model is
fitted with distributed tree aggregation, and scoring is a projection.  Only model
coefficients and a few scalars reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vellum.operators import documents as docs
from vellum.operators.index import latest_attempts

RISK_FEATURES = (
    "name_matches",
    "in_subfolder",
    "empty_file",
    "no_page_text",
    "has_content_id",
    "content_matches_name",
    "content_has_punctuation",
    "fetch_failed",
    "log_size",
)


def file_features(listing: DataFrame) -> DataFrame:
    """Numeric features of landing files that the validation rules react to."""
    named = docs.extract_content_order_id(docs.parse_invoice_names(listing))
    content = F.col("content_order_id")

    def flag(c):
        return F.coalesce(c, F.lit(False)).cast("double")

    return named.select(
        "path",
        "file_name",
        flag(F.col("name_order_id").isNotNull()).alias("name_matches"),
        flag(F.size(F.split(F.col("path"), "/")) > 3).alias("in_subfolder"),
        flag(F.col("size_bytes") == 0).alias("empty_file"),
        flag(F.col("page1_text").isNull()).alias("no_page_text"),
        flag(content.isNotNull()).alias("has_content_id"),
        flag(content == F.col("name_order_id")).alias("content_matches_name"),
        flag(content.rlike(r"[^A-Za-z0-9]$")).alias("content_has_punctuation"),
        flag(F.col("fetch_error").isNotNull()).alias("fetch_failed"),
        F.log1p(F.coalesce(F.col("size_bytes"), F.lit(0)).cast("double")).alias("log_size"),
    )


def quarantine_training_set(listing: DataFrame, index: DataFrame) -> DataFrame:
    """Features of files with index history, labelled 1 when the latest attempt was not VALID."""
    latest = latest_attempts(index, ["run_id", "status"]).select(
        "file_name", (F.col("status") != docs.VALID).cast("double").alias("label")
    )
    return file_features(listing).join(latest, on="file_name", how="inner")


def fit_quarantine_model(training: DataFrame):
    """A logistic regression of quarantine on the file features."""
    assembler = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, lr]).fit(training)


def score_quarantine(model, files: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per file: quarantine probability and whether it crosses ``threshold``."""
    scored = model.transform(file_features(files))
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "path", "file_name", risk.alias("quarantine_risk"), (risk >= F.lit(threshold)).alias("likely_quarantined")
    )


def quarantine_risk(listing: DataFrame, index: DataFrame, new_files: DataFrame) -> DataFrame:
    """Learn from past outcomes and score the files not archived yet.

    With no outcome history there is nothing to learn from, and every file is returned
    unscored (NULL risk) rather than guessed.
    """
    training = quarantine_training_set(listing, index)
    if training.select("label").distinct().limit(2).count() < 2:
        return new_files.select(
            "path",
            "file_name",
            F.lit(None).cast("double").alias("quarantine_risk"),
            F.lit(None).cast("boolean").alias("likely_quarantined"),
        )
    return score_quarantine(fit_quarantine_model(training), new_files)


ANOMALY_FEATURES = ("items_sum", "paid_sum")
# Residuals beyond this many robust standard deviations (1.4826 x median absolute residual)
# are flagged, with at least the checks' one-unit money tolerance.
ANOMALY_SIGMAS = 5.0


def order_total_anomalies(reconciliation: DataFrame) -> DataFrame:
    """Fit order_total ~ items_sum + paid_sum and flag orders far off the fitted relation."""
    data = reconciliation.filter(F.col("order_total").isNotNull()).select(
        "order_id",
        F.col("order_total").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in ANOMALY_FEATURES],
    )
    assembler = VectorAssembler(inputCols=list(ANOMALY_FEATURES), outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="label", regParam=0.0)]).fit(data)
    scored = model.transform(data).withColumn("residual", F.col("label") - F.col("prediction"))
    mad = scored.agg(F.percentile_approx(F.abs(F.col("residual")), 0.5, 10_000).alias("mad")).first()["mad"] or 0.0
    limit = max(1.0, ANOMALY_SIGMAS * 1.4826 * float(mad))
    return scored.select(
        "order_id",
        F.col("label").alias("order_total"),
        F.col("prediction").alias("expected_total"),
        "residual",
        (F.abs(F.col("residual")) > F.lit(limit)).alias("is_anomaly"),
    )
