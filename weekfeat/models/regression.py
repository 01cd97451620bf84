"""Shared code for the supervised models: history features, and fitting, scoring and saving a linear model."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekfeat.operators.activity import COUNTS, MEASURES, PAIR_KEYS
from weekfeat.operators.trailing import day_range_window
from weekfeat.operators.weeks import HISTORY_WEEKS
from weekfeat.session import materialize
from weekfeat.sources.folders import Folder

# Categorical features are hashed, so the model has a fixed size and can score unseen values.
_HASH_BUCKETS = 1024

_SCOPES = {"pair": PAIR_KEYS, "user": ("user_id",)}

# Log-scaled trailing activity per user-category pair and per user, as SQL over the columns that
# ``with_weekly_history`` adds. Rounding keeps feature cardinality low regardless of the number of examples.
HISTORY_FEATURES = (
    *(f"rint(log2(1 + {scope}_{name}))" for scope in _SCOPES for name in COUNTS),
    *(f"rint(ln(1 + greatest({scope}_spend, 0)))" for scope in _SCOPES),
)


def with_weekly_history(
    totals: DataFrame, lookback_weeks: int = HISTORY_WEEKS
) -> DataFrame:
    """Add ``pair_*`` and ``user_*``: measures summed over the ``lookback_weeks`` before each row's ``week_start``.

    ``totals`` must be aggregated by user, category and week or day, which limits skew to one row per category and
    period for any user. If it is already partitioned by user (``aggregate_colocated``), neither window needs a shuffle.
    """
    history = {
        f"{scope}_{name}": F.zeroifnull(
            F.expr(f"sum(double({name}))").over(
                day_range_window(keys, "week_start", -7 * lookback_weeks, -1)
            )
        )
        for scope, keys in _SCOPES.items()
        for name in MEASURES
    }
    return totals.withColumns(history)


@dataclass(frozen=True)
class LinearModel:
    """A fitted Spark ML pipeline, including feature preprocessing.

    ``label_mean`` is the mean training label, used as the baseline prediction.
    """

    pipeline: PipelineModel
    label_mean: float

    @classmethod
    def fit(
        cls,
        estimator: LogisticRegression | LinearRegression,
        examples: DataFrame,
        label: str,
        numbers: Sequence[str],
        categories: Sequence[str],
        default: float,
    ) -> LinearModel:
        """Fit ``label`` on features given as SQL expressions. With no examples, the model always predicts ``default``.

        The examples are read once, and those with identical features are aggregated into one weighted row. The
        optimum is unchanged, and the cost of an optimiser pass no longer grows with the number of examples.
        """
        numeric = {
            f"number_{index}": f"CAST({expr} AS DOUBLE)"
            for index, expr in enumerate(numbers)
        }
        categorical = {
            f"category_{index}": f"CAST({expr} AS STRING)"
            for index, expr in enumerate(categories)
        }
        preprocessor = _add_columns_transformer(numeric | categorical)
        # Classification needs a row per class; for regression the mean label is sufficient.
        label_keys = [label] if isinstance(estimator, LogisticRegression) else []
        weighted = materialize(
            preprocessor.transform(examples)
            .groupBy(*numeric, *categorical, *label_keys)
            .agg(
                F.expr(f"avg(double({label})) AS label"), F.expr("count(*) AS weight")
            ),
            "training-rows",
        )
        label_mean = weighted.selectExpr("sum(label * weight) / sum(weight)").collect()[
            0
        ][0]
        if label_mean is None:
            return cls(
                PipelineModel(
                    [_add_columns_transformer({"prediction": f"double({default})"})]
                ),
                default,
            )
        encoders = [
            FeatureHasher(
                inputCols=list(categorical),
                outputCol="hashed",
                numFeatures=_HASH_BUCKETS,
            ),
            VectorAssembler(inputCols=[*numeric, "hashed"], outputCol="features"),
        ]
        model = estimator.fit(
            PipelineModel(encoders).transform(weighted), {estimator.weightCol: "weight"}
        )
        return cls(PipelineModel([preprocessor, *encoders, model]), label_mean)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LinearModel:
        """Load a model written by ``save``."""
        metrics = json.loads(Folder(spark, location).read_text("quality.json"))
        return cls(PipelineModel.load(f"{location}/model"), metrics["label_mean"])

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append ``output_col``: the positive-class probability for a classifier, otherwise the predicted value."""
        scored = self.pipeline.transform(df)
        prediction = (
            vector_to_array(F.col("probability"))[1]
            if "probability" in scored.columns
            else F.col("prediction")
        )
        return scored.select(*df.columns, prediction.alias(output_col))

    def save(
        self, spark: SparkSession, location: str, metrics: Mapping[str, object]
    ) -> None:
        """Store the model, and ``quality.json`` next to it, in a location that holds no model yet."""
        self.pipeline.save(f"{location}/model")
        report = {**metrics, "label_mean": self.label_mean}
        Folder(spark, location).create_text(
            "quality.json", json.dumps(report, indent=2, default=str)
        )


def _add_columns_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")
