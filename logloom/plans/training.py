"""Train, save and apply the severity and triage classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.levels import SEVERITIES, TRIAGE_LABELS
from logloom.operators.learning import classifiers
from logloom.session import materialize


def train_severity(
    templates: DataFrame, verdicts: DataFrame, model_path: str
) -> DataFrame:
    """Train a severity classifier on labelled template text; return each template's split, label and prediction."""
    examples = classifiers.build_severity_examples(templates, verdicts)
    return _train(examples, model_path, SEVERITIES[0]).select(
        "template", "split", "label", "predicted"
    )


def train_triage(rows: DataFrame, labels: DataFrame, model_path: str) -> DataFrame:
    """Train a triage classifier on the log table; return each template's split, label and prediction."""
    examples = classifiers.build_triage_examples(rows, labels)
    return _train(examples, model_path, TRIAGE_LABELS[0]).select(
        "template_id", "split", "label", "predicted"
    )


def predict_severity(templates: DataFrame, model_path: str) -> DataFrame:
    """Add the ``predicted`` severity of each ``template``."""
    features = templates.withColumn(
        "terms", classifiers.extract_text_terms(F.col("template"))
    )
    return _predict(features, model_path, SEVERITIES[0])


def predict_triage(rows: DataFrame, model_path: str) -> DataFrame:
    """Return the ``predicted`` label of each ``template_id`` in the log table."""
    return _predict(
        materialize(classifiers.extract_triage_terms(rows)),
        model_path,
        TRIAGE_LABELS[0],
    )


def _train(examples: DataFrame, model_path: str, default_label: str) -> DataFrame:
    """Train, save and apply a model. With no training rows, the model is empty and predicts ``default_label``."""
    examples = materialize(examples)
    classifiers.train(examples).write.parquet(model_path)
    return _predict(examples, model_path, default_label)


def _predict(features: DataFrame, model_path: str, default_label: str) -> DataFrame:
    model = features.sparkSession.read.schema(classifiers.MODEL_SCHEMA).parquet(
        model_path
    )
    return classifiers.predict(model, features, default_label)
