"""Cross-fitting: score each example out of fold, using a model that was not trained on its label."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, pmod, xxhash64, zeroifnull

from brandweave.operators.relational import union_all
from brandweave.sources.files import write_metadata
from brandweave.workspace import materialize, measure, run_concurrently

log = logging.getLogger(__name__)

NUM_FOLDS = 3
MODEL_FOLDER = "model"
QUALITY_REPORT = "quality.json"


def cross_fit(
    examples: DataFrame,
    features: Mapping[str, Column],
    keys: Sequence[str],
    group_cols: Sequence[str],
    folder: str,
) -> DataFrame:
    """Return each example's `keys`, `label` and out-of-fold `probability` of label 1.

    `label` is 1, 0 or null. Examples with the same `group_cols` values share a fold, and each fold is scored by
    a model trained on the other folds. A final model trained on all labeled examples is saved in `folder` for
    scoring new data, along with a quality report.
    """
    spark = examples.sparkSession
    examples = examples.withColumn("fold", pmod(xxhash64(*group_cols), NUM_FOLDS))
    examples = materialize(
        examples.select(*keys, "label", "fold", _assemble_features(features))
    )
    training_sets = [
        examples,
        *(examples.filter(col("fold") != fold) for fold in range(NUM_FOLDS)),
    ]
    final_model, *fold_models = run_concurrently(
        spark, *(partial(_fit, df, len(features)) for df in training_sets)
    )
    scored = union_all(
        _score(fold_models[fold], examples.filter(col("fold") == fold), keys)
        for fold in range(NUM_FOLDS)
    )
    scored, _ = run_concurrently(
        spark,
        partial(
            _save_and_report,
            scored,
            dict(zip(features, final_model.coefficients.toArray().tolist())),
            folder,
        ),
        partial(final_model.write().overwrite().save, f"{folder}/{MODEL_FOLDER}"),
    )
    return scored


def score_with_saved_model(
    examples: DataFrame,
    features: Mapping[str, Column],
    keys: Sequence[str],
    folder: str,
) -> DataFrame:
    """Score new examples with the model that `cross_fit` saved in `folder`, without retraining."""
    model = LogisticRegressionModel.load(f"{folder}/{MODEL_FOLDER}")
    return _score(
        model, examples.select(*keys, "label", _assemble_features(features)), keys
    )


def _assemble_features(features: Mapping[str, Column]) -> Column:
    return array(
        *(zeroifnull(feature.cast("double")) for feature in features.values())
    ).alias("values")


def _fit(examples: DataFrame, width: int) -> LogisticRegressionModel:
    # Add one all-zero example per class as a prior, so the fit is well defined with few labels or a single class.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id)", f"array_repeat(0D, {width})"
    )
    training = (
        examples.filter("label IS NOT NULL").select("label", "values").union(prior)
    )
    return LogisticRegression(regParam=0.005, maxIter=25, tol=1e-3).fit(
        training.select("label", array_to_vector(col("values")).alias("features"))
    )


def _score(
    model: LogisticRegressionModel, examples: DataFrame, keys: Sequence[str]
) -> DataFrame:
    predictions = model.transform(
        examples.withColumn("features", array_to_vector(col("values")))
    )
    return predictions.select(
        *keys, "label", vector_to_array(col("probability"))[1].alias("probability")
    )


def _save_and_report(
    scored: DataFrame, weights: dict[str, float], folder: str
) -> DataFrame:
    scored = materialize(scored)
    report = measure(
        scored,
        positives=expr("count_if(label = 1)"),
        negatives=expr("count_if(label = 0)"),
        held_out_brier_score=expr("avg(pow(probability - label, 2))"),
    ).asDict()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    has_both_classes = report["positives"] and report["negatives"]
    report["held_out_area_under_roc"] = (
        evaluator.evaluate(scored.filter("label IS NOT NULL"))
        if has_both_classes
        else None
    )
    log.info("held-out quality of the model in %s: %s", folder, report)
    write_metadata(
        scored.sparkSession,
        f"{folder}/{QUALITY_REPORT}",
        {**report, "weights": weights},
    )
    return scored
