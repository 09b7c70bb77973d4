"""Retention outcome model: which eligible calls end retained.

Features avoid any driver-side vocabulary: categorical keys go through
``FeatureHasher`` and the free-text reason through a tokenizer and
``HashingTF``, so the feature space has a fixed size however many distinct
spellings or notes the table holds. Logistic regression is fitted with
Spark ML's distributed optimizer (one tree-aggregate per iteration).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions.outcomes import insurer_family, is_eligible, is_retained
from retentio.rules import DEFAULT_RULES, Rules
from retentio.session import scratch_path

CATEGORICAL = ("distributor_key", "insurer_key", "family", "channel_key", "desk_key", "product_key",
               "contact_type_key", "intake_medium_key")
HASH_SIZE = 1 << 14


def model_frame(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Eligible calls with the label and the raw feature columns (status and classification excluded)."""
    df = facts.filter(is_eligible(rules=rules))
    return df.select(
        "call_id", "executed_on", is_retained(rules=rules).cast("double").alias("label"),
        "distributor_key", "insurer_key", insurer_family(rules=rules).alias("family"), "channel_key", "desk_key",
        F.upper("product").alias("product_key"), F.upper("contact_type").alias("contact_type_key"),
        F.upper("intake_medium").alias("intake_medium_key"),
        F.coalesce(F.lower("reason"), F.lit("")).alias("reason_text"))


def pipeline(max_iter: int = 20, reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=list(CATEGORICAL), outputCol="keys_v", numFeatures=HASH_SIZE),
        RegexTokenizer(inputCol="reason_text", outputCol="reason_tokens", pattern=r"\W+", minTokenLength=2),
        HashingTF(inputCol="reason_tokens", outputCol="reason_v", numFeatures=HASH_SIZE),
        VectorAssembler(inputCols=["keys_v", "reason_v"], outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg),
    ])


def fit(facts: DataFrame, cutoff: str = "2026-07-01", rules: Rules = DEFAULT_RULES) -> PipelineModel:
    """Fit on eligible calls before the cutoff date.

    The model is saved and loaded again: a fresh one keeps its training summary and with it the session, which cannot be
    sent to tasks once rows were observed in it.
    """
    train = model_frame(facts, rules).filter(F.col("executed_on") < F.lit(cutoff).cast("date"))
    folder = scratch_path(facts.sparkSession, "model")
    pipeline().fit(train).save(folder)
    return PipelineModel.load(folder)


def score(model: PipelineModel, facts: DataFrame, cutoff: str = "2026-07-01", rules: Rules = DEFAULT_RULES,
          keep_label: bool = False) -> DataFrame:
    """Retention probability of every eligible call on or after the cutoff date."""
    later = model_frame(facts, rules).filter(F.col("executed_on") >= F.lit(cutoff).cast("date"))
    out = model.transform(later).withColumn("p_retained", vector_to_array("probability")[1])
    cols = ["call_id", "p_retained"] + (["label"] if keep_label else [])
    return out.select(*cols)


def retention_outcome_model(facts: DataFrame, cutoff: str = "2026-07-01", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Train on calls before ``cutoff``, score eligible calls from ``cutoff`` on: call_id, p_retained."""
    return score(fit(facts, cutoff, rules), facts, cutoff, rules)


def area_under_roc(scored: DataFrame) -> float:
    """AUC of ``p_retained`` against ``label``."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_retained", labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(scored)
