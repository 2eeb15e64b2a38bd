"""Fitted supervised models and their serialization to and from table rows."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.models.records import records

MODELS_SCHEMA = (
    "model_id bigint, horizon int, model_name string, feature_cols array<string>, "
    "feature_mean array<double>, feature_scale array<double>, intercept double, "
    "terms array<struct<coef: double, "
    "hinges: array<struct<feature: string, knot: double, sign: int>>>>, "
    "layers array<struct<weights: array<array<double>>, bias: array<double>>>, "
    "gamma double, support_vectors array<array<double>>, dual_coef array<double>, "
    "settings string, iterations int, "
    "candidates array<struct<settings: string, rmse: double, mae: double, bias: double>>"
)
# Maximum number of models to load when every model scores every row.
MAX_MODELS = 1000


class Hinge(NamedTuple):
    """The hinge function ``max(0, sign * (z[feature] - knot))``."""

    feature: int
    knot: float
    sign: int


# A product of hinges. The empty product is the constant 1.
Term = tuple[Hinge, ...]
# A weight matrix of shape (inputs, units) and one bias per unit.
Layer = tuple[np.ndarray, np.ndarray]


def evaluate_terms(z: np.ndarray, terms: Sequence[Term]) -> np.ndarray:
    """Evaluate each term on each row of `z`, returning an array of shape (terms, rows)."""
    columns = np.ascontiguousarray(z.T)
    values = np.empty((len(terms), len(z)), z.dtype)
    # NumPy compares against an array several times faster than against a scalar.
    zeros = np.zeros(len(z), z.dtype)
    term_cache = {(): 1}
    for product, term in zip(values, terms):
        # Most terms extend an earlier term by one hinge, so reuse the cached prefix.
        prefix = term[:-1] if term[:-1] in term_cache else ()
        product[:] = term_cache[prefix]
        for feature, knot, sign in term[len(prefix) :]:
            hinge_values = columns[feature] - knot
            if sign != 1:
                hinge_values *= sign
            product *= np.maximum(hinge_values, zeros, out=hinge_values)
        term_cache[term] = product
    return values


def compute_activations(z: np.ndarray, layers: Sequence[Layer]) -> list[np.ndarray]:
    """Return the input and each layer's output, applying ReLU to all but the last layer."""
    activations = [z]
    for depth, (weights, bias) in enumerate(layers, start=1):
        output = activations[-1] @ weights
        output += bias
        activations.append(
            np.maximum(output, 0, out=output) if depth < len(layers) else output
        )
    return activations


def gaussian_kernel(z: np.ndarray, centres: np.ndarray, gamma: float) -> np.ndarray:
    """Compute ``exp(-gamma * squared distance)`` between each row of `z` and each centre."""
    exponent = z @ (2 * gamma * centres.T)
    exponent -= gamma * np.einsum("ij,ij->i", z, z)[:, None]
    exponent -= gamma * np.einsum("ij,ij->i", centres, centres)
    return np.exp(exponent, out=exponent)


@dataclass(frozen=True)
class Formula:
    """A function of standardized features: `intercept` plus any hinge, network or kernel components.

    `iterations` is the number of epochs, steps or batches of terms the fit took to converge.
    """

    intercept: float
    terms: Sequence[tuple[float, Term]] = ()
    layers: Sequence[Layer] = ()
    gamma: float = 0.0
    support_vectors: np.ndarray = field(default_factory=lambda: np.empty((0, 0)))
    dual_coef: np.ndarray = field(default_factory=lambda: np.empty(0))
    iterations: int | None = None

    def __call__(self, z: np.ndarray) -> np.ndarray:
        return evaluate_formulas([self], z)[0]


def evaluate_formulas(formulas: Sequence[Formula], z: np.ndarray) -> np.ndarray:
    """Evaluate each formula on each row of `z`, returning an array of shape (formulas, rows).

    Consecutive formulas with the same gamma and support vectors reuse the kernel matrix.
    """
    predictions = np.empty((len(formulas), len(z)))
    gamma = None
    centres = None
    for values, formula in zip(predictions, formulas):
        values[:] = formula.intercept
        if formula.terms:
            coefficients, terms = zip(*formula.terms)
            values += np.array(coefficients) @ evaluate_terms(z, terms)
        if formula.layers:
            values += compute_activations(z, formula.layers)[-1][:, 0]
        if len(formula.dual_coef):
            if formula.gamma != gamma or not np.array_equal(
                formula.support_vectors, centres
            ):
                gamma = formula.gamma
                centres = formula.support_vectors
                kernel = gaussian_kernel(z, centres, gamma)
            values += kernel @ formula.dual_coef
    return predictions


@dataclass(frozen=True)
class PooledModel:
    """A `Formula` with its input features and their scaling parameters.

    `settings` holds the selected hyperparameters as JSON. `candidates` lists every configuration
    evaluated, with its validation metrics.
    """

    horizon: int
    name: str
    feature_cols: Sequence[str]
    mean: np.ndarray
    scale: np.ndarray
    formula: Formula
    settings: str | None = None
    candidates: Sequence[Mapping[str, object]] = ()
    stored_id: int | None = None

    @property
    def model_id(self) -> int:
        """The stored ID if set, otherwise a hash of the horizon, name and feature columns."""
        key = repr((self.horizon, self.name, *self.feature_cols)).encode()
        derived_id = int.from_bytes(hashlib.sha256(key).digest()[:8], signed=True)
        return derived_id if self.stored_id is None else self.stored_id

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return unclipped forecasts for rows of raw features in `feature_cols` order."""
        return self.formula((x - self.mean) / self.scale)

    def to_row(self) -> dict:
        def serialize_hinge(hinge: Hinge) -> dict:
            return hinge._asdict() | {"feature": self.feature_cols[hinge.feature]}

        formula = self.formula
        return {
            "model_id": self.model_id,
            "horizon": self.horizon,
            "model_name": self.name,
            "feature_cols": list(self.feature_cols),
            "feature_mean": self.mean,
            "feature_scale": self.scale,
            "intercept": formula.intercept,
            "terms": [
                {"coef": c, "hinges": [*map(serialize_hinge, term)]}
                for c, term in formula.terms
            ],
            "layers": [
                {"weights": list(w), "bias": bias} for w, bias in formula.layers
            ],
            "gamma": formula.gamma,
            "support_vectors": list(formula.support_vectors),
            "dual_coef": formula.dual_coef,
            "settings": self.settings,
            "iterations": formula.iterations,
            "candidates": list(self.candidates),
        }

    @classmethod
    def from_row(cls, row: dict) -> PooledModel:
        feature_cols = row["feature_cols"]

        def parse_term(hinges: Sequence[dict]) -> Term:
            return tuple(
                Hinge(feature_cols.index(h["feature"]), h["knot"], h["sign"])
                for h in hinges
            )

        formula = Formula(
            row["intercept"],
            [(entry["coef"], parse_term(entry["hinges"])) for entry in row["terms"]],
            [(np.array(layer["weights"]), layer["bias"]) for layer in row["layers"]],
            row["gamma"],
            np.array(row["support_vectors"]),
            row["dual_coef"],
            row.get("iterations"),
        )
        scaler = (row["feature_mean"], row["feature_scale"])
        metadata = (row.get("settings"), row.get("candidates", ()), row["model_id"])
        return cls(
            row["horizon"], row["model_name"], feature_cols, *scaler, formula, *metadata
        )


def models_to_record_batch(
    models: Sequence[PooledModel], schema: pa.Schema | None = None
) -> pa.RecordBatch:
    """Serialize models as `MODELS_SCHEMA` rows. Executors cannot parse DDL and must pass `schema`."""
    schema = schema or to_arrow_schema(StructType.fromDDL(MODELS_SCHEMA))
    return pa.RecordBatch.from_pylist([model.to_row() for model in models], schema)


def models_to_dataframe(
    spark: SparkSession, models: Sequence[PooledModel]
) -> DataFrame:
    arrow_table = pa.Table.from_batches([models_to_record_batch(models)])
    return spark.createDataFrame(arrow_table, StructType.fromDDL(MODELS_SCHEMA))


def load_models(models_df: DataFrame) -> list[PooledModel]:
    """Collect pooled models to the driver, raising an error if there are more than `MAX_MODELS`."""
    arrow_table = models_df.limit(MAX_MODELS + 1).toArrow()
    if len(arrow_table) > MAX_MODELS:
        raise ValueError(
            f"Expected at most {MAX_MODELS} pooled models, one per family and horizon"
        )
    return [PooledModel.from_row(row) for row in records(arrow_table)]
