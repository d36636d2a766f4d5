"""A binary classifier over sets of terms, using feature hashing and logistic regression in Spark ML."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.sources.scratch import materialize


@dataclass(frozen=True)
class TermClassifier:
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        features: int,
        shrinkage: float,
        balanced: bool = False,
        iterations: int = 25,
    ) -> Self:
        """Train a model to predict ``label`` (0 or 1) from the ``terms`` array, weighting each row by ``count``.

        The score is constant unless both classes are present. ``shrinkage`` is the L2 regularization strength,
        expressed as an equivalent number of examples. ``balanced`` gives both classes the same total weight.
        """
        # Floating-point sums are order-dependent, so sort to make training reproducible.
        examples = materialize(examples.sortWithinPartitions("terms", "label"))
        class_counts = dict(examples.groupBy("label").sum("count").collect())
        if len(class_counts) < 2:
            constant_scorer = SQLTransformer(
                statement=f"SELECT *, {int(1 in class_counts)}D AS score FROM __THIS__"
            )
            return cls(PipelineModel([constant_scorer]))

        total = class_counts[0] + class_counts[1]
        weight = F.col("count")
        if balanced:
            weight *= F.when(
                F.col("label") == 1, total / 2 / class_counts[1]
            ).otherwise(total / 2 / class_counts[0])
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=features, binary=True
        )
        regression = LogisticRegression(
            weightCol="weight",
            regParam=shrinkage / total,
            standardization=False,
            maxIter=iterations,
            tol=1e-4,
        )
        regression.setRawPredictionCol("").setPredictionCol("")
        return cls(
            Pipeline(stages=[hashing_tf, regression]).fit(
                examples.withColumn("weight", weight)
            )
        )

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def score(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add a ``score`` column with the probability of the positive class."""
        scored = self.pipeline.transform(df.withColumn("terms", terms))
        if "probability" in scored.columns:
            scored = scored.withColumn(
                "score", vector_to_array(F.col("probability"))[1]
            )
        return scored.select(*df.columns, "score")
