"""Classifiers that predict a label from sequence content alone."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrays_zip, col, lit, pmod, xxhash64

from seqlake.functions.scores import with_prediction
from seqlake.genome import ALL_SEGMENTS, INTERNAL_SEGMENTS, SURFACE_SEGMENTS
from seqlake.kernels.kmers import iter_slices
from seqlake.operators import splits
from seqlake.operators.features import Vocabulary
from seqlake.operators.forest import Forest
from seqlake.operators.kmers import DEFAULT_K
from seqlake.operators.linear import REG_PARAM, LinearModel
from seqlake.runtime import run_concurrently

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
NAIVE_BAYES = "naive_bayes"
MODEL_TYPES = {
    LOGISTIC_REGRESSION: LogisticRegressionModel,
    RANDOM_FOREST: RandomForestClassificationModel,
    NAIVE_BAYES: NaiveBayesModel,
}
SPARSE_MODEL_TYPES = {LOGISTIC_REGRESSION: LinearModel, RANDOM_FOREST: Forest}
ALGORITHMS = tuple(MODEL_TYPES)

MAX_CLASSES = 60
MAX_ITERATIONS = 30

# Up to this many features, vectors are dense and about as large as the sequence, which suits MLlib.
_MAX_NARROW_FEATURES = 256
_MAX_TASK_WINDOWS = 120_000_000
# MLlib computes a full gradient per block of rows, so blocks should be large. However, a task caches
# 16 blocks before Spark checks their size, and the JVM rounds large arrays up to whole heap
# regions. At this size, a block's values and indices stay just below 4 and 2 MB.
_BLOCK_MEGABYTES = 5.8
# Spilled blocks pass through Java object streams, which retain up to 100 of them in memory that
# Spark doesn't track. Tasks above this size use half-size blocks, which keeps that near 300 MB.
_LARGE_TASK_WINDOWS = 25_000_000


class Task(NamedTuple):
    """A classification task: the target label and the segments whose sequences it uses."""

    name: str
    target: str
    segments: tuple[int, ...]


SEGMENT_TASK = Task("segment", "segment", ALL_SEGMENTS)
SURFACE_TASK = Task("subtype_surface", "subtype", SURFACE_SEGMENTS)
INTERNAL_TASK = Task("subtype_internal", "subtype", INTERNAL_SEGMENTS)
TASKS = (SEGMENT_TASK, SURFACE_TASK, INTERNAL_TASK)


def build_labelled_examples(sequences: DataFrame, *columns: str) -> DataFrame:
    """Split into train and test by strain, keeping the sequences, labels and extra ``columns``."""
    return splits.split_by_strain(sequences, "seq", "subtype", *columns)


def select_task_rows(examples: DataFrame, task: Task) -> DataFrame:
    """Select a task's rows from `build_labelled_examples` and add the string label ``actual``."""
    if task.target == "subtype":
        label = splits.subtype_class(
            splits.get_top_subtypes(splits.count_subtypes(examples))
        )
    else:
        label = col(task.target).cast("string")
    is_eligible = col("segment").isin(*task.segments) & col(task.target).isNotNull()
    return examples.filter(is_eligible).withColumn("actual", label)


def select_test_rows(rows: DataFrame, classes: Iterable[str]) -> DataFrame:
    """Return the test split of `select_task_rows`, limited to the model's known ``classes``."""
    return rows.filter((col("side") == splits.TEST) & col("actual").isin(list(classes)))


@dataclass(frozen=True)
class Classifier:
    """A trained model together with the vocabulary and the classes that it depends on.

    With fewer than two classes or no features, ``model`` is None and scores are the class priors.
    """

    algorithm: str
    vocabulary: Vocabulary
    class_sizes: dict[str, int]
    model: Model | LinearModel | Forest | None

    @property
    def losses(self) -> list[float]:
        """The training loss per iteration of a newly trained linear model."""
        if isinstance(self.model, LinearModel):
            return self.model.losses
        has_history = (
            isinstance(self.model, LogisticRegressionModel) and self.model.hasSummary
        )
        return self.model.summary.objectiveHistory if has_history else []

    @property
    def coefficients(self) -> np.ndarray:
        """Linear model coefficients by class and feature, on the unstandardized feature scale."""
        if self.model is None:
            return np.zeros((len(self.class_sizes), len(self.vocabulary)))
        if isinstance(self.model, LinearModel):
            return self.model.coefficients
        return self.model.coefficientMatrix.toArray()

    def score(self, sequences: DataFrame) -> DataFrame:
        """Replace ``seq`` with ``scores``, a probability per class. Supports streaming input."""
        passthrough_columns = sequences.drop("seq").columns
        sizes = self.class_sizes.values()
        if self.model is None:
            scored = sequences
            probabilities = lit([size / sum(sizes) for size in sizes])
        elif isinstance(self.model, LinearModel | Forest):
            scored = sequences
            probabilities = self.model.probabilities()
        else:
            vectors = sequences.withColumn("features", self.vocabulary.tf_idf())
            scored = self.model.transform(vectors)
            probabilities = vector_to_array("probability")
        scores = arrays_zip(
            lit(list(self.class_sizes)).cast("array<string>").alias("label"),
            probabilities.cast("array<double>").alias("probability"),
        )
        return scored.select(*passthrough_columns, scores.alias("scores"))

    def predict(self, sequences: DataFrame) -> DataFrame:
        """Run `score` and add ``predicted`` and ``confidence``, both null without training data."""
        return with_prediction(self.score(sequences))


@dataclass(frozen=True)
class Experiment:
    """A task's train and test splits, with features and classes derived from training data only.

    Feature vectors are twelve times the size of their sequences, so they are kept only during a fit.
    """

    train: DataFrame
    test: DataFrame
    vocabulary: Vocabulary
    class_sizes: dict[str, int]

    @classmethod
    def prepare(cls, rows: DataFrame, k: int = DEFAULT_K) -> Experiment:
        """Split the output of `select_task_rows`, dropping test classes unseen in training."""
        train = rows.filter(col("side") == splits.TRAIN)
        vocabulary, class_sizes = run_concurrently(
            rows.sparkSession,
            lambda: Vocabulary.fit(train, k),
            lambda: dict(
                train.groupBy("actual").count().orderBy("actual").take(MAX_CLASSES + 1)
            ),
        )
        if len(class_sizes) > MAX_CLASSES:
            raise ValueError(
                f"over {MAX_CLASSES} classes; fold the rare ones together first"
            )
        return cls(train, select_test_rows(rows, class_sizes), vocabulary, class_sizes)

    @property
    def classes(self) -> tuple[str, ...]:
        return tuple(self.class_sizes)

    @property
    def train_rows(self) -> int:
        return sum(self.class_sizes.values())

    def fit(self, algorithm: str, **options: int) -> Classifier:
        """Train one of the `ALGORITHMS` on all features."""
        train_fn = {
            LOGISTIC_REGRESSION: self._logistic_regression,
            RANDOM_FOREST: self._random_forest,
            NAIVE_BAYES: self._naive_bayes,
        }[algorithm]
        is_trainable = len(self.classes) > 1 and len(self.vocabulary) > 0
        model = train_fn(**options) if is_trainable else None
        return Classifier(algorithm, self.vocabulary, self.class_sizes, model)

    def _label(self) -> Column:
        return array_position(lit(list(self.classes)), col("actual")) - 1.0

    def _vectors(self, rows: DataFrame) -> DataFrame:
        # With the class count in the metadata, MLlib skips a counting pass and allows empty classes.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        features = self.vocabulary.tf_idf().alias("features")
        return rows.select(self._label().alias("label", metadata=metadata), features)

    def _logistic_regression(
        self, max_iterations: int = MAX_ITERATIONS
    ) -> Model | LinearModel:
        if len(self.vocabulary) <= _MAX_NARROW_FEATURES:
            return self._narrow_regression(max_iterations)
        train_df = self.train.withColumn("label", self._label())
        sizes = self.class_sizes.values()
        return LinearModel.fit(train_df, self.vocabulary, list(sizes), max_iterations)

    def _narrow_regression(self, max_iterations: int) -> Model:
        """Fit an MLlib logistic regression on a small vocabulary.

        Each task returns a full gradient, so it needs a comparable amount of input to be worthwhile.
        MLlib caches the vectors itself, in blocks that spill to disk, so no second copy is kept.
        """
        n_windows = int(self.vocabulary.occurrences.sum())
        cores = self.train.sparkSession.sparkContext.defaultParallelism
        max_useful_tasks = 1 + 2 * n_windows // (
            len(self.vocabulary) * len(self.classes)
        )
        n_tasks = min(max_useful_tasks, cores) * (
            1 + n_windows // (cores * _MAX_TASK_WINDOWS)
        )
        is_large = n_windows > n_tasks * _LARGE_TASK_WINDOWS
        estimator = LogisticRegression(
            family="multinomial",
            regParam=REG_PARAM,
            maxIter=max_iterations,
            maxBlockSizeInMB=_BLOCK_MEGABYTES / 2 if is_large else _BLOCK_MEGABYTES,
        )
        # Sort for CPU cache locality: similar sequences access the same coefficients.
        partitioned = self.train.select("segment", "actual", "seq").repartitionByRange(
            n_tasks, "seq"
        )
        return estimator.fit(
            self._vectors(partitioned.sortWithinPartitions("segment", "seq"))
        )

    def _naive_bayes(self) -> Model:
        """Fit on weighted class means, as the model depends only on per-class counts and sums."""
        estimator = NaiveBayes(modelType="multinomial", smoothing=1.0, weightCol="rows")
        return estimator.fit(self._class_means())

    def _class_means(self) -> DataFrame:
        """Return the count of training ``rows`` and mean ``features`` per partition and label."""
        vectorize = self.vocabulary.weigher()
        n_classes = len(self.classes)
        n_features = len(self.vocabulary)

        def compute_means(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_classes, n_features))
            counts = np.zeros(n_classes)
            for batch in batches:
                labels = batch["label"].to_numpy().astype(np.intp)
                counts += np.bincount(labels, minlength=n_classes)
                for chunk in iter_slices(batch["seq"]):
                    matrix, weights = vectorize(chunk)
                    flat_idx = labels[matrix.rows] * n_features + matrix.columns
                    np.add.at(sums.reshape(-1), flat_idx, weights)
                    labels = labels[len(chunk) :]
            for label in np.flatnonzero(counts):
                count = counts[label]
                mean = sums[label] / counts[label]
                yield pa.record_batch(
                    {"label": [float(label)], "rows": [count], "mean": [mean]}
                )

        train_df = self.train.select(self._label().alias("label"), "seq")
        means = train_df.mapInArrow(
            compute_means, "label double, rows double, mean array<double>"
        )
        return means.select("label", "rows", array_to_vector("mean").alias("features"))

    def _random_forest(self, max_rows: int | None = None) -> Forest:
        """Fit a random forest on all training rows, or a sample of about ``max_rows`` if set."""
        train_df = self.train.withColumn("label", self._label())
        if max_rows is not None:
            train_df = train_df.filter(
                pmod(xxhash64("accession"), self.train_rows) < max_rows
            )
        return Forest.fit(train_df, self.vocabulary, len(self.classes), splits.SEED)
