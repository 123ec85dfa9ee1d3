"""Suggest a finding's severity using text classification."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, col, concat_ws, get, lit

from auditlake.functions.codes import SEVERITY_SPELLINGS, UNKNOWN
from auditlake.functions.text import words
from auditlake.sources.scratch import materialise

DEFAULT_SEVERITY = "Medium"


def suggest_severity(
    current_findings: DataFrame, cut_off: date, num_features: int = 2**15
) -> DataFrame:
    """Train on findings of known severity opened before ``cut_off``, and score the remaining findings.

    The model is a multinomial logistic regression on a binary bag of words from the title and description.
    ``confidence`` is the predicted probability of ``suggested_severity``. No words are dropped: they are
    hashed into ``num_features`` features, which bounds the model size regardless of vocabulary size.
    """
    text = concat_ws(" ", "finding_title", "finding_description")
    is_training = (col("opened_date") < cut_off) & (col("finding_severity") != UNKNOWN)
    findings = materialise(
        current_findings.select(
            "finding_id",
            "finding_severity",
            array_distinct(words(text)).alias("words"),
            is_training.alias("is_example"),
        )
    )
    predictions = _fit_and_predict(
        findings.where("is_example"), findings.where("NOT is_example"), num_features
    )
    return predictions.select(
        "finding_id", "finding_severity", "suggested_severity", "confidence"
    )


def _fit_and_predict(
    training_df: DataFrame, inference_df: DataFrame, num_features: int
) -> DataFrame:
    training_df = training_df.where("size(words) > 0")
    class_counts = dict(training_df.groupBy("finding_severity").count().collect())
    if len(class_counts) < 2:
        # With fewer than two classes, fall back to the Laplace-smoothed class prior.
        severity, n_examples = next(iter(class_counts.items()), (DEFAULT_SEVERITY, 0))
        confidence = (n_examples + 1) / (n_examples + len(SEVERITY_SPELLINGS))
        return inference_df.withColumns(
            {"suggested_severity": lit(severity), "confidence": lit(confidence)}
        )

    labels = sorted(class_counts)
    labelled_df = StringIndexerModel.from_labels(
        labels, "finding_severity", "label"
    ).transform(training_df)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=30, tol=1e-3),
    ]
    predictions = Pipeline(stages=stages).fit(labelled_df).transform(inference_df)
    return predictions.withColumns(
        {
            "suggested_severity": get(lit(labels), col("prediction").cast("int")),
            "confidence": array_max(vector_to_array("probability")),
        }
    )
