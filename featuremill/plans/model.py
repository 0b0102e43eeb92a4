"""A fraud classifier trained on the point-in-time training set.

Spark ML fits the model on the executors.  Missing feature values become
a sentinel plus a missing-value indicator, so "no value" stays distinct
from zero.  Rows are split by `row_id`, so copies of a spine row fall on
the same side and get the same score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.plans.retrieval import TRAINING_REFERENCES, build_training_set
from featuremill.sources.catalog import FeatureStore

MISSING = -1.0e12
HOLDOUT_MODULUS = 5


def model_inputs(training: DataFrame, features: list[str]) -> DataFrame:
    cols = {}
    for f in features:
        v = F.col(f).cast("double")
        cols[f"_x_{f}"] = F.when(v.isNull() | F.isnan(v), F.lit(MISSING)).otherwise(v)
        cols[f"_m_{f}"] = F.when(v.isNull() | F.isnan(v), F.lit(1.0)).otherwise(F.lit(0.0))
    return training.withColumns(cols).withColumn("_y", F.col("label").cast("double"))


def train_and_score(training: DataFrame, features: list[str], model_path: str | None = None,
                    seed: int = 7) -> DataFrame:
    """Fit on rows with row_id % 5 != 0 and score the held-out rows."""
    data = model_inputs(training, features)
    inputs = [c for c in data.columns if c.startswith("_x_") or c.startswith("_m_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_features"),
        GBTClassifier(featuresCol="_features", labelCol="_y", maxIter=40, maxDepth=4, stepSize=0.1, seed=seed),
    ])
    held_out = F.pmod(F.col("row_id"), F.lit(HOLDOUT_MODULUS)) == 0
    model = pipeline.fit(data.where(~held_out))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data.where(held_out))
    return scored.select("row_id", "label", vector_to_array("probability").getItem(1).alias("score"))


def train_label_model(spark: SparkSession, data_dir: str, store: FeatureStore | None = None) -> DataFrame:
    """Train on the point-in-time training set, store the model, and score held-out events."""
    store = store or FeatureStore.fresh(spark)
    training = build_training_set(spark, data_dir, store=store)
    features = [r.split(":", 1)[1] for r in TRAINING_REFERENCES]
    scores = train_and_score(training, features, model_path=f"{store.location}/label_model")
    return store.save("label_scores", scores)
