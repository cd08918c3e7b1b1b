"""Learned device types for devices the pattern rule cannot classify.

Devices the device_type rule classifies (User Device, Network, Server) are the
training set; their label is the rule's result. Features are the words of
every text the sources hold about a device (operating-system texts of all
three sources, configuration and scanner classes, hardware model), hashed into
a sparse vector. A multinomial naive Bayes model from Spark ML is fitted on
the cluster and applied to the devices the rule leaves as Other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import classifiers as C
from ..sources.tables import Catalog
from .enrichment import build_profile

TEXT_COLUMNS = (
    "cmdb_asset_os", "cmdb_asset_sys_class_name", "scan_host_os", "scan_host_sys_class_name",
    "agent_report_os_version",
)


def device_features(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Profiled devices with the rule's device_type and one text of all their descriptions."""
    p = build_profile(Catalog(spark, base), dt)
    words = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in TEXT_COLUMNS],
                        F.coalesce(F.col("agent_report_hardware.model"), F.lit("")))
    return p.select("entity_id", "cmdb_asset_os", "scan_host_os",
                    C.device_type(F.col("cmdb_asset_os")).alias("rule_type"),
                    F.lower(words).alias("text"))


def fit_model(labeled: DataFrame, num_features: int = 1 << 16, smoothing: float = 1.0) -> PipelineModel:
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9]+", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        StringIndexer(inputCol="rule_type", outputCol="label"),
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
    ])
    return pipeline.fit(labeled)


def predict(model: PipelineModel, devices: DataFrame) -> DataFrame:
    labels = model.stages[2].labels
    out = model.transform(devices)
    out = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels).transform(out)
    return out.select(
        "entity_id", "cmdb_asset_os", "scan_host_os", "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def learned_device_type(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Predicted device_type, with the model's confidence, of every profiled device
    the pattern rule leaves as Other."""
    feats = device_features(spark, base, dt)
    model = fit_model(feats.where(F.col("rule_type") != F.lit("Other")))
    return predict(model, feats.where(F.col("rule_type") == F.lit("Other")))


def train_device_type_model(spark: SparkSession, base: str, model_path: str, dt: str | None = None) -> str:
    """Fit the model on the rule-classified devices and save the pipeline (overwriting)."""
    feats = device_features(spark, base, dt)
    fit_model(feats.where(F.col("rule_type") != F.lit("Other"))).write().overwrite().save(model_path)
    return model_path


def predict_with_saved_model(spark: SparkSession, base: str, model_path: str, dt: str | None = None) -> DataFrame:
    """Apply a saved model to the devices the pattern rule leaves as Other."""
    feats = device_features(spark, base, dt)
    return predict(PipelineModel.load(model_path), feats.where(F.col("rule_type") == F.lit("Other")))
