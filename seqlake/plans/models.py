"""Model training and inference jobs that write models and predictions to the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    length,
    lit,
    ln,
    row_number,
    when,
    zeroifnull,
)

from seqlake.operators import classifiers, evaluation, splits, studies
from seqlake.operators.classifiers import Classifier, Experiment, Task, select_task_rows
from seqlake.operators.copies import representatives
from seqlake.operators.features import Vocabulary
from seqlake.plans import layout
from seqlake.runtime import checkpoint, run_concurrently, create_local_df, stage
from seqlake.sources.lake import Lake, Table, collect_report_rows, generate_unique_name

ModelKey = tuple[str, str]

_KEYS = list(evaluation.MODEL_KEYS)
_MLLIB_METADATA = "metadata"


def save_classifier(lake: Lake, name: str, classifier: Classifier) -> None:
    """Save a classifier. The vocabulary table is written last and references the saved model."""
    base_dir = layout.CLASSIFIER.format(name=name)
    model_folder = classifier.model and f"{base_dir}/model/{generate_unique_name()}"
    if model_folder:
        classifier.model.save(lake.folder(model_folder).path)
    _vocabulary_table(lake, name).write(
        classifier.vocabulary.to_frame(),
        k=classifier.vocabulary.k,
        algorithm=classifier.algorithm,
        class_sizes=classifier.class_sizes,
        model_folder=model_folder,
    )


def load_classifier(lake: Lake, name: str) -> Classifier | None:
    """Load the latest classifier saved under ``name``, or return ``None`` if there is none."""
    table = _vocabulary_table(lake, name)
    if not (props := table.properties()):
        return None
    vocabulary = Vocabulary.from_frame(table.read(), props["k"])
    model = None
    if props["model_folder"]:
        folder = lake.folder(props["model_folder"])
        if folder.has(_MLLIB_METADATA):
            model = classifiers.MODEL_TYPES[props["algorithm"]].load(folder.path)
        else:
            model = classifiers.SPARSE_MODEL_TYPES[props["algorithm"]].load(
                folder.path, vocabulary
            )
    return Classifier(props["algorithm"], vocabulary, props["class_sizes"], model)


def get_model_versions(lake: Lake) -> list[int]:
    """Return the model version (number of saves) for each task."""
    return [_vocabulary_table(lake, task.name).version() for task in classifiers.TASKS]


def store_split(lake: Lake, sequences: DataFrame) -> DataFrame:
    """Write the train/test split after validating that no strain appears in both sets."""
    split = splits.split_by_strain(sequences).select(
        "accession", "strain", "bucket", "side"
    )
    splits.ensure_no_strain_leaks(split)
    return lake.table(layout.SPLIT).write(split)


def train_segment_classifier(
    sequences: DataFrame, algorithm: str = classifiers.NAIVE_BAYES
) -> Classifier:
    """Train a segment classifier.

    Segments are well separated, so single-pass naive Bayes is as accurate as the other algorithms.
    """
    rows = select_task_rows(
        classifiers.build_labelled_examples(sequences), classifiers.SEGMENT_TASK
    )
    return Experiment.prepare(rows).fit(algorithm)


def compare_models(
    lake: Lake,
    sequences: DataFrame,
    tasks: Sequence[Task] = classifiers.TASKS,
    algorithms: Sequence[str] = classifiers.ALGORITHMS,
) -> DataFrame:
    """Train every algorithm on every task, and save each task's best model under its name."""
    spark = lake.spark
    examples = classifiers.build_labelled_examples(sequences)
    splits.ensure_no_strain_leaks(examples)
    prep_jobs = (
        partial(Experiment.prepare, select_task_rows(examples, task)) for task in tasks
    )
    experiments = dict(
        zip((task.name for task in tasks), run_concurrently(spark, *prep_jobs))
    )
    keys = [(task, algorithm) for algorithm in algorithms for task in experiments]
    fit_jobs = (partial(experiments[task].fit, algorithm) for task, algorithm in keys)
    models = dict(zip(keys, run_concurrently(spark, *fit_jobs)))

    scores = lake.table(layout.TEST_SCORES).write(_score_test_sets(experiments, models))
    metrics = lake.table(layout.MODEL_METRICS).write(
        _compare_models(experiments, keys, scores)
    )
    metric_rows = collect_report_rows(metrics)
    best = {row["task"]: row["algorithm"] for row in metric_rows if row["is_best"]}
    best_scores = scores.join(metrics.filter("is_best"), _KEYS, "left_semi")
    run_concurrently(
        spark,
        *(
            partial(save_classifier, lake, task, models[task, best[task]])
            for task in best
        ),
        lambda: lake.table(layout.BEST_PREDICTIONS).write(
            evaluation.get_predictions(best_scores)
        ),
        lambda: lake.table(layout.BEST_CONFUSION).write(
            evaluation.build_confusion_matrix(best_scores)
        ),
        lambda: lake.table(layout.TRAINING_LOSS).write(
            _get_training_losses(lake, models)
        ),
        lambda: lake.export_csv("model_metrics", metrics, order=_KEYS),
    )
    lake.write_report("models", best=best, metrics=metric_rows)
    return metrics


def record_scale_curve(lake: Lake, sequences: DataFrame) -> DataFrame:
    """Write and export the segment model's quality and runtime at increasing data sizes."""
    rows = select_task_rows(
        classifiers.build_labelled_examples(sequences), classifiers.SEGMENT_TASK
    )
    curve = lake.table(layout.SCALE_CURVE).write(studies.scale_curve(rows))
    lake.export_csv("scale_curve", curve, order=["percent"])
    return curve


def impute_missing_segments(
    lake: Lake, sequences: DataFrame, algorithm: str = classifiers.NAIVE_BAYES
) -> DataFrame:
    """Predict and store the segment of each unique sequence with no segment label.

    Uses the saved segment model, or trains one with ``algorithm`` if none exists.
    """
    unique = representatives(sequences, "segment", "isolate", "subtype", "title", "seq")
    saved_classifier = load_classifier(lake, classifiers.SEGMENT_TASK.name)
    classifier = saved_classifier or train_segment_classifier(unique, algorithm)
    unlabelled = unique.filter(col("segment").isNull()).withColumn(
        "seq_length", length("seq")
    )
    predictions = classifier.predict(unlabelled).select(
        "accession",
        "seq_length",
        col("predicted").cast("int").alias("predicted_segment"),
        "confidence",
        evaluation.is_accepted().alias("accepted"),
        "title",
        lit(classifier.algorithm).alias("algorithm"),
    )
    stored = lake.table(layout.IMPUTED_SEGMENTS).write(predictions)
    count_exprs = count("*").alias("records"), count_if("accepted").alias("accepted")
    segment_counts = collect_report_rows(
        stored.groupBy("predicted_segment").agg(*count_exprs)
    )
    accepted_count = sum(row["accepted"] for row in segment_counts)
    lake.write_report("imputation", accepted=accepted_count, segments=segment_counts)
    return stored


def flag_reassortants(
    lake: Lake, sequences: DataFrame, algorithm: str = classifiers.LOGISTIC_REGRESSION
) -> DataFrame:
    """Predict the subtype of held-out internal genes and store high-confidence mismatches.

    A mismatch suggests that the gene reassorted into a virus with different surface genes. Uses
    the saved internal-gene model, or trains one with ``algorithm`` if none exists.
    """
    origin_cols = ["country", "region", "collection_year", "host"]
    examples = classifiers.build_labelled_examples(sequences, *origin_cols)
    rows = select_task_rows(examples, classifiers.INTERNAL_TASK)
    saved_classifier = load_classifier(lake, classifiers.INTERNAL_TASK.name)
    classifier = saved_classifier or Experiment.prepare(rows).fit(algorithm)
    predictions = classifier.predict(
        classifiers.select_test_rows(rows, classifier.class_sizes)
    )
    result_cols = [
        "actual",
        "predicted",
        "confidence",
        evaluation.is_candidate().alias("is_candidate"),
    ]
    results = checkpoint(
        predictions.select("accession", "strain", "segment", *origin_cols, *result_cols)
    )
    candidates = results.filter("is_candidate").drop("is_candidate")
    candidates = candidates.withColumn("algorithm", lit(classifier.algorithm))
    stored = lake.table(layout.CANDIDATES).write(candidates)
    pairs = stored.groupBy("actual", "predicted").count()
    top_pairs = collect_report_rows(
        pairs.orderBy(desc("count"), "actual", "predicted").limit(15)
    )
    lake.write_report(
        "reassortant_candidates", candidates=stored.count(), pairs=top_pairs
    )
    return results


def annotate(lake: Lake, records: DataFrame, archive: DataFrame) -> DataFrame:
    """Predict and store the segment and subtype of clean records using the best saved models.

    Models are trained on ``archive`` only if any are missing. Null segments are imputed from
    high-confidence predictions, and the segment determines which of the two subtype models is used.
    """
    if not all(get_model_versions(lake)):
        compare_models(lake, archive)
    load_jobs = (
        partial(load_classifier, lake, task.name) for task in classifiers.TASKS
    )
    best_models = dict(zip(classifiers.TASKS, run_concurrently(lake.spark, *load_jobs)))

    def predict(task: Task, df: DataFrame) -> DataFrame:
        renames = {
            "predicted": f"predicted_{task.target}",
            "confidence": f"{task.target}_confidence",
        }
        predictions = best_models[task].predict(df.withColumn("letters", col("seq")))
        return predictions.drop("scores").withColumnsRenamed(
            {**renames, "letters": "seq"}
        )

    input_df = records.select("accession", "segment", "subtype", "title", "seq")
    predicted_segment = col("predicted_segment").cast("int")
    accepted_segment = when(
        evaluation.is_accepted("segment_confidence"), predicted_segment
    )
    segment_cols = {
        "predicted_segment": predicted_segment,
        "filled_segment": coalesce("segment", accepted_segment),
    }
    imputed = stage(
        predict(classifiers.SEGMENT_TASK, input_df).withColumns(segment_cols)
    )
    annotated = imputed.filter(col("filled_segment").isNull())
    for task in (classifiers.SURFACE_TASK, classifiers.INTERNAL_TASK):
        task_rows = imputed.filter(col("filled_segment").isin(*task.segments))
        annotated = annotated.unionByName(
            predict(task, task_rows), allowMissingColumns=True
        )

    annotated = annotated.withColumn("seq_length", length("seq")).drop("seq")
    stored = lake.table(layout.ANNOTATIONS).write(annotated)
    lake.write_report(
        "annotation",
        algorithms={
            task.name: classifier.algorithm for task, classifier in best_models.items()
        },
        segments_filled=stored.agg(count("filled_segment") - count("segment")).first()[
            0
        ],
    )
    return stored


def _vocabulary_table(lake: Lake, name: str) -> Table:
    return lake.table(f"{layout.CLASSIFIER.format(name=name)}/vocabulary")


def _score_test_sets(
    experiments: Mapping[str, Experiment], models: Mapping[ModelKey, Classifier]
) -> DataFrame:
    score_dfs = (
        model.score(experiments[task].test)
        .withColumns({"task": lit(task), "algorithm": lit(algorithm)})
        .select("accession", *_KEYS, "actual", "scores")
        for (task, algorithm), model in models.items()
    )
    return reduce(DataFrame.unionByName, score_dfs)


def _compare_models(
    experiments: Mapping[str, Experiment], keys: Sequence[ModelKey], scores: DataFrame
) -> DataFrame:
    rows = (
        (task, algorithm, len(experiments[task].classes), experiments[task].train_rows)
        for task, algorithm in keys
    )
    schema = "task string, algorithm string, classes int, train_rows bigint"
    train_stats = create_local_df(scores.sparkSession, rows, schema)
    rank = row_number().over(
        Window.partitionBy("task").orderBy(desc("f1_macro"), "algorithm")
    )
    return train_stats.join(
        evaluation.metrics(scores).drop("classes"), _KEYS, "left"
    ).select(
        *train_stats.columns,
        zeroifnull("n").alias("test_rows"),
        ln("classes").alias("chance_log_loss"),
        "accuracy",
        "f1_macro",
        "f1_weighted",
        "log_loss",
        (rank == 1).alias("is_best"),
    )


def _get_training_losses(
    lake: Lake, models: Mapping[ModelKey, Classifier]
) -> DataFrame:
    rows = (
        (task, algorithm, iteration, loss)
        for (task, algorithm), classifier in models.items()
        for iteration, loss in enumerate(classifier.losses)
    )
    schema = "task string, algorithm string, iteration int, loss double"
    return create_local_df(lake.spark, rows, schema)
