"""Prediction errors and evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.aqi import AQI_CLASSES, aqi_class, clip_aqi
from hazeline.functions.numeric import finite_columns
from hazeline.schemas import MODEL_KEY


def with_errors(predictions: DataFrame) -> DataFrame:
    """Clip ``y_pred`` to the AQI range, then add errors and the true and predicted AQI classes."""
    return predictions.withColumn("y_pred", clip_aqi("y_pred")).withColumns(
        {
            "error": F.expr("y_pred - y_true"),
            "abs_error": F.expr("abs(y_pred - y_true)"),
            "true_class": aqi_class("y_true"),
            "pred_class": aqi_class("y_pred"),
        }
    )


def usable_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep rows with finite ``y_true`` and ``y_pred``, deduplicate, and apply `with_errors`."""
    df = prediction_log.select(*MODEL_KEY, "datetime", "y_true", "y_pred")
    df = df.withColumns(finite_columns("y_true", "y_pred")).dropna(
        subset=["y_true", "y_pred"]
    )
    return with_errors(df.dropDuplicates([*MODEL_KEY, "datetime"]))


def score_predictions(
    predictions: DataFrame, keys: Sequence[str] = MODEL_KEY
) -> DataFrame:
    """Compute all metrics per group from the output of `with_errors` in a single aggregation.

    Columns: ``n``, ``mae``, ``mse``, ``rmse``, ``r2``, ``bias``, ``classes_seen``,
    ``class_accuracy`` and ``class_macro_f1``; Spark computes only those that are selected.
    R-squared is null for a single row. For constant ``y_true`` it is 1 if every prediction is
    exact, otherwise 0. Macro-F1 averages over the classes present in the true or predicted labels.
    """
    agg_exprs = [
        "count(*) AS n",
        "avg(abs_error) AS mae",
        "avg(error * error) AS mse",
        "avg(error) AS bias",
        "var_pop(y_true) AS truth_variance",
        "min(y_true) = max(y_true) AS constant_truth",
        "avg(int(true_class = pred_class)) AS class_accuracy",
        *(f"""try_divide(
                2 * count_if(true_class = '{name}' AND pred_class = '{name}'),
                count_if(true_class = '{name}') + count_if(pred_class = '{name}')
            ) AS f1_{name}""" for name in AQI_CLASSES),
    ]
    class_count = " + ".join(f"int(f1_{name} IS NOT NULL)" for name in AQI_CLASSES)
    f1_total = " + ".join(f"coalesce(f1_{name}, 0)" for name in AQI_CLASSES)
    return (
        predictions.groupBy(*keys)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            *keys,
            "n",
            "mae",
            "mse",
            "sqrt(mse) AS rmse",
            """CASE WHEN n = 1 THEN NULL
                    WHEN constant_truth THEN double(mae = 0)
                    ELSE 1 - try_divide(mse, truth_variance) END AS r2""",
            "bias",
            f"{class_count} AS classes_seen",
            "class_accuracy",
            f"({f1_total}) / ({class_count}) AS class_macro_f1",
        )
    )
