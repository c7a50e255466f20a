"""Linear models with target-encoded categorical features, using one column per feature.

Each category, such as a restaurant or customer, is encoded as its effect: the mean deviation of its training labels
from the global mean, shrunk towards zero for rare categories. Effects are joined from a lookup table, so there are no
hash collisions at any cardinality, and unseen categories have zero effect.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.storage.scratch import checkpoint

# Training rows use out-of-fold effects to prevent target leakage.
_FOLDS = 10
_RIDGE_PENALTY = 0.01
_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class LinearModel:
    """Label and feature specification for a linear or logistic regression.

    Attributes:
        label: SQL expression for the target. A boolean target is modelled as a probability.
        categories: SQL expressions for string categorical features, by name. Nulls have zero effect.
        numbers: SQL expressions for unscaled numeric features, by name. Nulls are filled with 0.
        shrinkage: Smoothing strength. A category with this many training rows gets half of its observed effect.
    """

    label: str
    categories: Mapping[str, str]
    numbers: Mapping[str, str]
    shrinkage: float

    def train(self, examples_df: DataFrame, path: str) -> bool:
        """Fit the model and save it to a new `path`. Return False for empty input or a single-class binary label."""
        is_binary = examples_df.selectExpr(self.label).dtypes[0][1] == "boolean"
        train_df = examples_df.select(
            "*",
            *named_exprs(
                label=f"double({self.label})", _fold=f"int(pmod(xxhash64(*), {_FOLDS}))"
            ),
        )
        n_rows, label_mean, label_varies = train_df.selectExpr(
            "count(*)", "avg(label)", "min(label) < max(label)"
        ).first()
        if not n_rows or (is_binary and not label_varies):
            return False
        self._effects(train_df, label_mean).write.partitionBy("category").parquet(
            f"{path}/effects"
        )
        regression = (LogisticRegression if is_binary else LinearRegression)(
            regParam=_RIDGE_PENALTY / n_rows,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        feature_columns = [f"_{name}" for name in (*self.categories, *self.numbers)]
        stages = [
            VectorAssembler(inputCols=feature_columns, outputCol="features"),
            regression,
        ]
        Pipeline(stages=stages).fit(self._with_features(train_df, path, "_fold")).save(
            f"{path}/regression"
        )
        return True

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add an `estimate` column with predictions from the model saved at `path`."""
        scored_df = PipelineModel.load(f"{path}/regression").transform(
            self._with_features(df, path, str(_FOLDS))
        )
        estimate = (
            vector_to_array("probability")[1]
            if "probability" in scored_df.columns
            else col("prediction")
        )
        return scored_df.select(*df.columns, estimate.alias("estimate"))

    def backtest(
        self, examples_df: DataFrame, time_column: str, holdout_start: str, path: str
    ) -> DataFrame:
        """Train on examples before `holdout_start` and score the rest. Return no rows if no model can be trained."""
        examples_df = checkpoint(examples_df)
        is_training = f"{time_column} < TIMESTAMP_NTZ'{holdout_start}'"
        if self.train(examples_df.filter(is_training), path):
            return self.score(examples_df.filter(f"NOT {is_training}"), path)
        return examples_df.selectExpr("*", "double(NULL) AS estimate").limit(0)

    def _effects(self, train_df: DataFrame, label_mean: float) -> DataFrame:
        """Compute `effects` per `category` and `value`: one out-of-fold effect per fold, then the full-data effect."""
        stack_args = ", ".join(
            f"'{name}', {sql}" for name, sql in self.categories.items()
        )
        unpivoted_df = train_df.selectExpr(
            "label",
            "_fold",
            f"stack({len(self.categories)}, {stack_args}) AS (category, value)",
        )
        effects_sql = ", ".join(
            f"sum(IF(_fold = {fold}, 0, label - {label_mean}D)) / (count_if(_fold != {fold}) + {self.shrinkage}D)"
            for fold in range(_FOLDS + 1)
        )
        return unpivoted_df.groupBy("category", "value").agg(
            *named_exprs(effects=f"array({effects_sql})")
        )

    def _with_features(self, df: DataFrame, path: str, fold_sql: str) -> DataFrame:
        reader = df.sparkSession.read.schema(
            "value string, effects array<double>, category string"
        )
        effects_df = reader.parquet(f"{path}/effects")
        for name, sql in self.categories.items():
            lookup_df = effects_df.filter(f"category = '{name}'").selectExpr(
                "value AS _value", "effects AS _effects"
            )
            joined_df = lookup_join(
                df.selectExpr("*", f"{sql} AS _value"), lookup_df, "_value"
            )
            df = joined_df.selectExpr(
                "* EXCEPT (_value, _effects)",
                f"coalesce(_effects[{fold_sql}], 0) AS _{name}",
            )
        return df.select(
            "*",
            *named_exprs(
                **{
                    f"_{name}": f"coalesce({sql}, 0)"
                    for name, sql in self.numbers.items()
                }
            ),
        )
