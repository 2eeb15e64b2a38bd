"""The output directory of a training run, read by diagnostics and serving.

=================  =======  =========================================================
``settings``       JSON     run configuration
``splits``         JSON     feature order and split sizes per location and horizon
``skipped``        JSON     locations skipped for too few rows, with the reason
``series_models``  Parquet  ARIMA and VARMA coefficients per location
``pooled_models``  Parquet  supervised models, shared by locations with equal features
``predictions``    Parquet  test predictions, partitioned by horizon and model
``metrics``        CSV      scores per location, horizon and model
``winners``        JSON     the best model per location and horizon
=================  =======  =========================================================
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.numeric import finite_columns
from hazeline.schemas import METRICS, SCORES_SCHEMA
from hazeline.sources.exchange import read_csv, save_csv, save_json, save_parquet
from hazeline.sources.files import Folder
from hazeline.workspace import make_unique_path

WINNERS_SCHEMA = "location_id bigint, horizon int, model_name string, rmse double, mae double, r2 double"
PREDICTIONS_SCHEMA = (
    "location_id bigint, horizon int, model_name string, datetime timestamp_ntz, "
    "datetime_local timestamp_ntz, y_true double, y_pred double, error double, abs_error double, "
    "true_class string, pred_class string"
)
_MODEL_FOLDER = "left(regexp_replace(lower(model_name), '[^a-z0-9]+', '_'), 64)"


class RunStore:
    """A run's artifacts. Saving a table overwrites it and returns it as read back from storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> RunStore:
        """Create an empty store at a unique path in the shared directory."""
        return cls(spark, make_unique_path(spark, "run"))

    def has(self, table: str) -> bool:
        return Folder(self.spark, f"{self.path}/{table}").exists()

    def save_settings(self, settings: Mapping[str, object]) -> None:
        settings_json = json.dumps(settings, default=repr)
        settings_df = self.spark.range(1, numPartitions=1).select(F.lit(settings_json))
        settings_df.write.mode("overwrite").text(f"{self.path}/settings")

    def settings(self) -> dict:
        return json.loads(self.spark.read.text(f"{self.path}/settings").first().value)

    def save_splits(self, splits: DataFrame) -> DataFrame:
        return save_json(splits, f"{self.path}/splits")

    def feature_orders(self) -> DataFrame:
        """Read the ordered ``feature_cols`` of the pooled models for each location and horizon."""
        schema = "location_id bigint, horizon int, feature_cols array<string>"
        return self.spark.read.schema(schema).json(f"{self.path}/splits")

    def save_skipped(self, locations: DataFrame) -> DataFrame:
        return save_json(locations, f"{self.path}/skipped")

    def save_series_models(self, models: DataFrame) -> DataFrame:
        return save_parquet(models, f"{self.path}/series_models")

    def series_models(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/series_models")

    def save_pooled_models(self, models: DataFrame) -> DataFrame:
        return save_parquet(models, f"{self.path}/pooled_models")

    def pooled_models(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/pooled_models")

    def save_predictions(self, predictions: DataFrame) -> DataFrame:
        """Save predictions partitioned by horizon and model.

        Model names are free text, so partition paths use a sanitized name; rows keep the original.
        """
        df = predictions.to(StructType.fromDDL(PREDICTIONS_SCHEMA))
        partition_cols = ("horizon", "model")
        output_df = df.withColumn("model", F.expr(_MODEL_FOLDER)).hint(
            "rebalance", *partition_cols
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_cols).parquet(f"{self.path}/predictions")
        return self.predictions()

    def predictions(self) -> DataFrame:
        df = self.spark.read.schema(PREDICTIONS_SCHEMA).parquet(
            f"{self.path}/predictions"
        )
        return df.to(StructType.fromDDL(PREDICTIONS_SCHEMA))

    def with_prediction_path(self, scores: DataFrame) -> DataFrame:
        """Add the path of the predictions partition that each score was computed from."""
        partition = F.expr(f"concat('/horizon=', horizon, '/model=', {_MODEL_FOLDER})")
        path = F.concat(F.lit(f"{self.path}/predictions"), partition)
        return scores.withColumn("prediction_path", path)

    def save_scores(self, scores: DataFrame) -> DataFrame:
        df = scores.to(StructType.fromDDL(SCORES_SCHEMA)).withColumns(
            finite_columns(*METRICS)
        )
        save_csv(df, f"{self.path}/metrics", free_text=True)
        return self.scores()

    def scores(self) -> DataFrame:
        """Read the typed metrics table, or return an empty DataFrame if none has been saved."""
        if not self.has("metrics"):
            return self.spark.createDataFrame([], SCORES_SCHEMA)
        df = read_csv(self.spark, f"{self.path}/metrics", SCORES_SCHEMA, free_text=True)
        # CSV cannot distinguish an empty string from null, but model names are never null.
        return df.fillna({"model_name": ""})

    def save_winners(self, best_models: DataFrame) -> DataFrame:
        return save_json(
            best_models.to(StructType.fromDDL(WINNERS_SCHEMA)), f"{self.path}/winners"
        )

    def winners(self) -> DataFrame:
        """Read the best models, or return an empty DataFrame if none have been saved."""
        if not self.has("winners"):
            return self.spark.createDataFrame([], WINNERS_SCHEMA)
        return self.spark.read.schema(WINNERS_SCHEMA).json(f"{self.path}/winners")
