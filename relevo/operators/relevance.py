"""Tuning, refitting and scoring of every collection's relevance classifier.

Each collection has an MLlib pipeline of its own: hashed term counts, inverse document
frequencies and an elastic-net logistic regression.  The grid (hash width by
regularisation) is searched with 5-fold cross-validation on the pattern-labelled training
rows; the grid point with the best mean area under the ROC curve is refitted on all of them.

Rows are laid out by collection first, so that each fit and each scoring pass reads its own
collection only.  Several collections are fitted at once, because one small
collection cannot keep a cluster busy.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, VarianceThresholdSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.operators.metrics import exact_auc
from relevo.operators.model import (DEFAULT_REG, DEFAULT_WIDTH, ELASTIC_NET, MAX_ITER,
                                    NUM_FOLDS, REG_PARAMS, WIDTHS, assign_folds)
from relevo.session import scratch_path
from relevo.sinks.files import exists

COLLECTIONS_AT_ONCE = 8
GRID = "collection_id string, num_features int, reg_param double, mean_auc double, chosen boolean"


@dataclass
class RelevanceModels:
    """The tuning grid and the refitted pipeline of every trainable collection."""
    grid: DataFrame  # one row per collection and grid point
    pipelines: dict[str, PipelineModel]
    fits: int  # per collection

    @property
    def chosen(self) -> DataFrame:
        return self.grid.where("chosen")


def by_collection(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written with a folder for each collection; a large collection spreads over many files."""
    path = scratch_path(rows.sparkSession, name)
    spread = rows.repartitionByRange("collection_id", F.xxhash64(*rows.columns))
    spread.write.partitionBy("collection_id").parquet(path)
    fields = [f for f in rows.schema if f.name != "collection_id"]
    schema = T.StructType([*fields, rows.schema["collection_id"]])
    return rows.sparkSession.read.schema(schema).parquet(path)


def for_each_collection(rows: DataFrame, task) -> dict:
    """``task(rows of a collection)`` for every collection, several at a time."""
    ids = sorted(r[0] for r in rows.select("collection_id").distinct().collect())  # catalog entries
    run = inheritable_thread_target(rows.sparkSession)(
        lambda cid: (cid, task(rows.where(F.col("collection_id") == cid))))
    with ThreadPool(COLLECTIONS_AT_ONCE) as pool:
        return dict(pool.map(run, ids, chunksize=1))


def logistic(width: int, reg: float, max_iter: int = MAX_ITER) -> LogisticRegression:
    return LogisticRegression(regParam=reg, elasticNetParam=ELASTIC_NET, maxIter=max_iter)


def linear_svm(width: int, reg: float) -> LinearSVC:
    return LinearSVC(regParam=reg, maxIter=MAX_ITER)


def naive_bayes(width: int, smoothing: float) -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing)


def cross_validated_auc(rows: DataFrame, classifier, points, folds: int, tokens: str) -> list[float]:
    """Mean held-out AUC of each (width, setting) of ``points`` over the folds of one collection.

    Document frequencies and classifier are fitted without the held-out fold.  Settings of
    the same width share their features.
    """
    widths = sorted({width for width, _ in points})
    for width in widths:
        rows = HashingTF(inputCol=tokens, outputCol=f"tf{width}", numFeatures=width).transform(rows)
    rows = rows.drop(tokens).persist()
    judged = None
    for fold in range(folds):
        train, held = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        margins = []
        for width in widths:
            idf = IDF(inputCol=f"tf{width}", outputCol=f"x{width}").fit(train)
            features, held = idf.transform(train), idf.transform(held)
            for i, (_, setting) in ((i, p) for i, p in enumerate(points) if p[0] == width):
                fitted = (classifier(width, setting).setFeaturesCol(f"x{width}").setPredictionCol("")
                          .setRawPredictionCol(f"raw{i}"))
                if fitted.hasParam("probabilityCol"):
                    fitted = fitted.setProbabilityCol("")
                held = fitted.fit(features).transform(held)
                raw = vector_to_array(f"raw{i}")
                margins.append(F.struct(F.lit(i).alias("point"), (raw[1] - raw[0]).alias("margin")))
        part = held.select("fold", "label", F.inline(F.array(*margins)))
        judged = part if judged is None else judged.unionByName(part)
    auc = exact_auc(judged, ["fold", "point"], "margin").groupBy("point").agg(F.avg("auc").alias("auc"))
    means = {r["point"]: r["auc"] for r in auc.collect()}
    rows.unpersist()
    return [means.get(i, 0.5) for i in range(len(points))]


def relevance_pipeline(width: int, reg: float, max_iter: int = MAX_ITER, tokens: str = "words") -> Pipeline:
    return Pipeline(stages=[HashingTF(inputCol=tokens, outputCol="tf", numFeatures=width),
                            IDF(inputCol="tf", outputCol="features"), logistic(width, reg, max_iter)])


def fit_wide(rows: DataFrame, width: int = DEFAULT_WIDTH, reg: float = DEFAULT_REG,
             max_iter: int = MAX_ITER, tokens: str = "words") -> PipelineModel:
    """The pipeline of one collection for a width far above its number of words.

    Hash places that are alike in all training rows get no weight, so the regression leaves
    them out and its gradients stay as short as the collection's vocabulary.
    """
    features = Pipeline(stages=[HashingTF(inputCol=tokens, outputCol="tf", numFeatures=width),
                                IDF(inputCol="tf", outputCol="weighted"),
                                VarianceThresholdSelector(featuresCol="weighted", outputCol="features")]).fit(rows)
    column = "features" if features.stages[-1].selectedFeatures else "weighted"
    stages = features.stages if column == "features" else features.stages[:-1]
    regression = logistic(width, reg, max_iter).setFeaturesCol(column)
    return PipelineModel([*stages, regression.fit(PipelineModel(stages).transform(rows))])


def best_point(means: list[float]) -> int:
    """The highest mean, ties (to nine digits) to the earlier grid point."""
    return max(range(len(means)), key=lambda i: (round(means[i], 9), -i))


def tune(training: DataFrame, widths=WIDTHS, regs=REG_PARAMS, folds: int = NUM_FOLDS,
         max_iter: int = MAX_ITER, tokens: str = "words") -> RelevanceModels:
    """Cross-validate the grid for every collection of ``training`` and refit the best point."""
    points = [(int(width), float(reg)) for width in widths for reg in regs]

    def fit(rows: DataFrame):
        means = cross_validated_auc(rows, lambda w, r: logistic(w, r, max_iter), points, folds, tokens)
        best = best_point(means)
        return means, best, relevance_pipeline(*points[best], max_iter, tokens).fit(rows)

    folded = assign_folds(training).select("collection_id", "label", "fold", tokens)
    fitted = for_each_collection(by_collection(folded, "training"), fit)
    grid = [(cid, *point, means[i], i == best)
            for cid, (means, best, _) in fitted.items() for i, point in enumerate(points)]
    return RelevanceModels(training.sparkSession.createDataFrame(grid, GRID),
                           {cid: model for cid, (_, _, model) in fitted.items()}, len(points) * folds + 1)


def fit_single(training: DataFrame, width: int = DEFAULT_WIDTH, reg: float = DEFAULT_REG,
               max_iter: int = MAX_ITER, tokens: str = "words") -> RelevanceModels:
    """One model per collection at a fixed width and regularisation, on all training rows."""
    rows = by_collection(training.select("collection_id", "label", tokens), "training")
    fitted = for_each_collection(rows, lambda own: fit_wide(own, width, reg, max_iter, tokens))
    grid = [(cid, width, reg, None, True) for cid in fitted]
    return RelevanceModels(training.sparkSession.createDataFrame(grid, GRID), fitted, 1)


def score(models: RelevanceModels, docs: DataFrame, tokens: str = "words",
          key: str = "id") -> DataFrame:
    """Prediction and P(relevant) for every row of ``docs`` in a modelled collection."""
    rows = by_collection(docs.select("collection_id", key, tokens), "scoring")
    scored = rows.where("false").select("collection_id", key, F.lit(0.0).alias("probability"))
    for cid, model in models.pipelines.items():
        part = model.transform(rows.where(F.col("collection_id") == cid))
        scored = scored.unionByName(part.select("collection_id", key,
                                                vector_to_array("probability")[1].alias("probability")))
    return scored.select("collection_id", key, (F.col("probability") > 0.5).cast("double").alias("prediction"),
                         "probability")


def side_by_side(spark: SparkSession, task, items) -> list:
    """``task(item)`` for every item, several at a time."""
    with ThreadPool(COLLECTIONS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(task), items, chunksize=1)


def save(models: RelevanceModels, root: str) -> None:
    """Write the models; those of other collections already under ``root`` stay."""
    side_by_side(models.grid.sparkSession, lambda m: m[1].write().overwrite().save(f"{root}/pipelines/{m[0]}"), models.pipelines.items())
    (models.grid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("collection_id").parquet(f"{root}/grid"))


def load(spark: SparkSession, root: str, folds: int = NUM_FOLDS) -> RelevanceModels:
    """The models saved under ``root``; none if nothing was trained."""
    if not exists(spark, f"{root}/grid"):
        return RelevanceModels(spark.createDataFrame([], GRID), {}, 0)
    grid = spark.read.schema(GRID).parquet(f"{root}/grid").select("collection_id", "num_features", "reg_param", "mean_auc", "chosen")
    points = dict(grid.groupBy("collection_id").count().collect())  # catalog entries
    pipelines = side_by_side(spark, lambda cid: (cid, PipelineModel.load(f"{root}/pipelines/{cid}")), sorted(points))
    return RelevanceModels(grid, dict(pipelines), max(points.values()) * folds + 1)


def compare_families(training: DataFrame, logistic_grid: DataFrame, widths=WIDTHS, regs=REG_PARAMS,
                     folds: int = NUM_FOLDS, tokens: str = "words") -> DataFrame:
    """Best mean AUC of logistic regression, naive Bayes and a linear SVM on the same folds."""
    svm_points = [(int(width), float(reg)) for width in widths for reg in regs]
    bayes_points = [(int(width), 1.0) for width in widths]

    def compare(rows: DataFrame):
        for family, classifier, points, name in (("naive_bayes", naive_bayes, bayes_points, "smoothing"),
                                                 ("linear_svm", linear_svm, svm_points, "reg_param")):
            means = cross_validated_auc(rows, classifier, points, folds, tokens)
            width, setting = points[best_point(means)]
            yield family, f"num_features={width}, {name}={setting}", max(means)

    folded = assign_folds(training).select("collection_id", "label", "fold", tokens)
    found = for_each_collection(by_collection(folded, "training"), lambda rows: list(compare(rows)))
    others = training.sparkSession.createDataFrame(
        [(cid, *best) for cid, rows in found.items() for best in rows],
        "collection_id string, family string, best_settings string, mean_auc double")
    settings = F.format_string("num_features=%d, reg_param=%s", "num_features", F.col("reg_param").cast("string"))
    return logistic_grid.where("chosen").select(
        "collection_id", F.lit("logistic").alias("family"), settings.alias("best_settings"), "mean_auc").unionByName(others)
