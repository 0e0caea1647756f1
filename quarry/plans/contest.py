"""Classification contest job: scale, project on principal components, fit a neural classifier,
cross-validate with stratified folds, predict the test rows and write the submission file.

Input tables: ``contest_train`` (row_id, f00..f31, Label), ``contest_test`` (row_id, f00..f31) and
``contest_template`` (row_id, Label placeholder, in submission order).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import (centred_grams, column_moments, moments_of_gram, principal_components, project,
                                       standardize, standardized_covariance)
from quarry.operators.neural import Variant, fit_mlp, held_out_classes
from quarry.operators.sampling import stratified_folds
from quarry.operators.stats import distribution_distances
from quarry.session import scratch_path
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

VARIANCE_SHARE = 0.69
HIDDEN = 300
ALPHA = 0.5
FOLDS = 10
FOLD_SEED = 43
MODEL_SEED = 0
#: Two sets differ at the 5 % level beyond this many times the root of (n + m) / (n m).
DRIFT_LEVEL = 1.358
#: Shares of variance to keep, each with the classifier's penalty, that model selection compares.
SETTINGS = ((0.5, ALPHA), (VARIANCE_SHARE, ALPHA), (0.9, ALPHA), (1.0, ALPHA))


def feature_columns(train: DataFrame) -> list[str]:
    """All columns but the leading id and the label."""
    return [c for c in train.columns[1:] if c != "Label"]


def _sets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "contest_train"), read_table(spark, data_dir, "contest_test")


def contest_shape_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of both sets, the feature count and the distinct class labels."""
    train, test = _sets(spark, data_dir)
    classes = train.agg(F.array_sort(F.collect_set("Label")).alias("class_ids"))
    sizes = train.agg(F.count("*").cast("long").alias("train_rows")).crossJoin(
        test.agg(F.count("*").cast("long").alias("test_rows")))
    return sizes.crossJoin(classes).select(
        "train_rows", "test_rows", F.lit(len(feature_columns(train))).alias("features"),
        F.size("class_ids").alias("classes"), "class_ids")


def standardized_sets(train: DataFrame, test: DataFrame, fit_on: str = "train") -> DataFrame:
    """Both sets as ``(set, row_id, features)`` z-scores with the statistics of ``fit_on``."""
    cols = feature_columns(train)
    mean, std = column_moments(train if fit_on == "train" else test, cols)
    tr = standardize(train, cols, mean, std).select(F.lit("train").alias("set"), "row_id", "features", "Label")
    te = standardize(test, cols, mean, std).select(F.lit("test").alias("set"), "row_id", "features",
                                                   F.lit(None).cast("int").alias("Label"))
    return tr.unionByName(te)


def contest_standardize(spark: SparkSession, data_dir: str, fit_on: str = "train") -> DataFrame:
    """Feature rows of both sets as z-scores (population deviation of the ``fit_on`` set)."""
    train, test = _sets(spark, data_dir)
    return standardized_sets(train, test, fit_on).select("set", "row_id", "features")


def feature_drift(train: DataFrame, test: DataFrame) -> DataFrame:
    """Whether each feature is distributed alike in both sets, and the test rows' z-scores on the training scale.

    ``distance`` is the largest difference between the sets' shares of values up to any number; beyond
    ``DRIFT_LEVEL`` it is more than chance.
    """
    cols = feature_columns(train)
    mean, std = column_moments(train, cols)
    test_mean, test_std = column_moments(test, cols)
    scale = np.where(std > 0, 1 / np.where(std > 0, std, 1.0), 0.0)
    moments = train.sparkSession.createDataFrame(
        [(c, float(m), float(s)) for c, m, s in zip(cols, (test_mean - mean) * scale, test_std * scale)],
        "feature string, test_mean double, test_deviation double")
    n, m = F.col("first_rows").cast("double"), F.col("second_rows").cast("double")
    return distribution_distances(train, test, cols).join(F.broadcast(moments), "feature").select(
        "feature", "distance", (F.col("distance") > DRIFT_LEVEL * F.sqrt((n + m) / (n * m))).alias("differs"),
        "test_mean", "test_deviation")


def contest_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before submitting: does one set's scaling serve both?"""
    return feature_drift(*_sets(spark, data_dir))


CONTEST_FEATURE_DRIFT_SQL = f"""
WITH a AS (UNPIVOT (SELECT COLUMNS('^f[0-9]+$')::DOUBLE FROM contest_train) ON * INTO NAME feature VALUE x),
b AS (UNPIVOT (SELECT COLUMNS('^f[0-9]+$')::DOUBLE FROM contest_test) ON * INTO NAME feature VALUE x),
s AS (SELECT feature, count(*) AS n, avg(x) AS mean, stddev_pop(x) AS dev FROM a GROUP BY feature),
u AS (SELECT feature, count(*) AS m, avg(x) AS mean, stddev_pop(x) AS dev FROM b GROUP BY feature),
r AS (SELECT feature, x, sum(i) OVER w AS below_a, sum(1 - i) OVER w AS below_b
      FROM (SELECT *, 1 AS i FROM a UNION ALL SELECT *, 0 FROM b) WINDOW w AS (PARTITION BY feature ORDER BY x)),
d AS (SELECT feature, max(abs(below_a / n - below_b / m)) AS distance
      FROM r JOIN s USING (feature) JOIN u USING (feature) GROUP BY feature)
SELECT feature, distance, distance > {DRIFT_LEVEL} * sqrt((n + m) / (n * m)) AS differs,
       CASE WHEN s.dev > 0 THEN (u.mean - s.mean) / s.dev ELSE 0 END AS test_mean,
       CASE WHEN s.dev > 0 THEN u.dev / s.dev ELSE 0 END AS test_deviation
FROM d JOIN s USING (feature) JOIN u USING (feature)
"""


def fit_components(train: DataFrame, variance_share: float = VARIANCE_SHARE):
    """Principal components of the train-standardised training rows: eigenvalues, ratios, loadings
    and the raw training means."""
    mean, std, cov = standardized_covariance(train, feature_columns(train))
    values, ratio, loadings = principal_components(cov, variance_share)
    return values, ratio, loadings, mean


def contest_pca_components(spark: SparkSession, data_dir: str, variance_share: float = VARIANCE_SHARE) -> DataFrame:
    """The fewest principal components whose cumulative variance share exceeds ``variance_share``."""
    train, _ = _sets(spark, data_dir)
    values, ratio, loadings, _ = fit_components(train, variance_share)
    cum = np.cumsum(ratio)
    rows = [(i + 1, float(values[i]), float(ratio[i]), float(cum[i]), [float(x) for x in loadings[i]])
            for i in range(len(values))]
    return spark.createDataFrame(rows, "component int, variance double, ratio double, cumulative double, "
                                       "loadings array<double>")


def projected_sets(train: DataFrame, test: DataFrame, fit_on: str = "train",
                   variance_share: float = VARIANCE_SHARE) -> DataFrame:
    """Both sets standardised with ``fit_on`` statistics, centred on the standardised training mean
    and projected on the components fitted on the training rows."""
    cols = feature_columns(train)
    _, _, loadings, train_mean = fit_components(train, variance_share)
    fit_mean, fit_std = column_moments(train if fit_on == "train" else test, cols)
    z = standardized_sets(train, test, fit_on)
    # Mean of the standardised training rows, from the raw means: (mean_train - mean_fit) / std_fit.
    centre = np.where(fit_std > 0, (train_mean - fit_mean) / np.where(fit_std > 0, fit_std, 1.0), 0.0)
    return project(z, "features", centre, loadings, "components")


def contest_pca_projection(spark: SparkSession, data_dir: str, fit_on: str = "train") -> DataFrame:
    """Both sets projected onto the kept principal components."""
    train, test = _sets(spark, data_dir)
    return projected_sets(train, test, fit_on).select("set", "row_id", "components")


def contest_stratified_folds(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Shuffled, class-stratified fold numbers of the training rows."""
    train, _ = _sets(spark, data_dir)
    return stratified_folds(train.select("row_id", "Label"), "row_id", "Label", k, seed).select("row_id", "Label", "fold")


def _fit(rows: DataFrame, seed: int = MODEL_SEED):
    return fit_mlp(rows, "components", "Label", hidden=HIDDEN, alpha=ALPHA, seed=seed)


def predict_test(projected: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    train = projected.where(F.col("set") == "train").cache()
    model = _fit(train, seed)
    test = projected.where(F.col("set") == "test")
    return model.predict(test, "row_id", "components", "Label")


def contest_mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every test row from the neural classifier fitted on all training rows."""
    train, test = _sets(spark, data_dir)
    return predict_test(projected_sets(train, test))


def held_out_predictions(projected: DataFrame, folds: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    """``(fold, actual, predicted)`` of every training row, predicted by the model fitted without its fold."""
    rows = projected.where(F.col("set") == "train").join(folds.select("row_id", "fold"), "row_id")
    variants = [Variant(int(r[0]), ALPHA) for r in folds.select("fold").distinct().collect()]
    return held_out_classes(rows, variants, "row_id", "components", "Label", hidden=HIDDEN, seed=seed).drop("variant")


def cross_validate(projected: DataFrame, folds: DataFrame, seed: int = MODEL_SEED) -> DataFrame:
    """Accuracy of every fold's held-out predictions, and their unweighted mean."""
    right = (F.col("actual") == F.col("predicted")).cast("double")
    scores = held_out_predictions(projected, folds, seed).groupBy("fold").agg(
        F.count("*").alias("test_rows"), F.avg(right).alias("accuracy"))
    return scores.join(scores.agg(F.avg("accuracy").alias("mean_accuracy")), how="cross").select(
        "fold", "test_rows", "accuracy", "mean_accuracy")


def contest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per actual and predicted class over all folds, with each class's precision and recall."""
    train, test = _sets(spark, data_dir)
    folds = stratified_folds(train.select("row_id", "Label"), "row_id", "Label", FOLDS, FOLD_SEED)
    counts = held_out_predictions(projected_sets(train, test), folds).groupBy("actual", "predicted").agg(
        F.count("*").alias("rows"))
    classes = [int(r[0]) for r in train.select("Label").distinct().orderBy("Label").collect()]
    pairs = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    full = pairs.join(counts, ["actual", "predicted"], "left").na.fill(0, ["rows"])
    hit = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0))
    support = full.groupBy("actual").agg(F.sum("rows").alias("support"), hit.alias("hits"))
    guessed = full.groupBy(F.col("predicted").alias("actual")).agg(F.sum("rows").alias("guessed"))
    return full.join(support, "actual").join(guessed, "actual").select(
        "actual", "predicted", "rows", "support", (F.col("hits") / F.col("support")).alias("recall"),
        F.when(F.col("guessed") > 0, F.col("hits") / F.col("guessed")).alias("precision"))


def contest_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold stratified cross-validated accuracy of the neural classifier."""
    train, test = _sets(spark, data_dir)
    projected = projected_sets(train, test).cache()
    folds = stratified_folds(train.select("row_id", "Label"), "row_id", "Label", FOLDS, FOLD_SEED)
    return cross_validate(projected, folds)


def model_selection(train: DataFrame, folds: DataFrame, settings: Sequence[tuple[float, float]] = SETTINGS,
                    seed: int = MODEL_SEED) -> DataFrame:
    """Cross-validated accuracy of each setting ``(share of variance to keep, penalty)``, best first by ``position``.

    For each fold, means, deviations, principal components and classifier come from the other folds alone.
    One pass gives the Gram matrix of every fold; the sum without a fold's own gives its components.  A
    share of 1 keeps all components.  All classifiers are trained together.
    """
    cols = feature_columns(train)
    rows = train.join(folds.select("row_id", "fold"), "row_id").select(
        "row_id", "Label", "fold", *cols, F.array(*cols).alias("features"))
    shift, _ = column_moments(train, cols)
    grams = centred_grams(rows, cols, shift, "fold")
    variants = []
    for share, alpha in settings:
        for fold in grams:
            n, s, g = (sum(grams[other][i] for other in grams if other != fold) for i in range(3))
            mean, std, cov = moments_of_gram(n, s, g, shift)
            _, _, loadings = principal_components(cov, share if share < 1 else np.inf)
            scale = np.where(std > 0, 1 / np.where(std > 0, std, 1.0), 0.0)
            variants.append(Variant(fold, alpha, mean, scale[:, None] * loadings.T))
    found = held_out_classes(rows, variants, "row_id", label="Label", hidden=HIDDEN, seed=seed)
    setting = F.floor(F.col("variant") / len(grams)).cast("int").alias("setting")
    scores = (found.groupBy(setting, "fold").agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
              .groupBy("setting").agg(F.avg("accuracy").alias("mean"), F.min("accuracy").alias("lowest")).collect())
    ranked = sorted((-r["mean"], *settings[r["setting"]], r["lowest"]) for r in scores)
    return train.sparkSession.createDataFrame(
        [(float(share), float(alpha), -mean, lowest, i) for i, (mean, share, alpha, lowest) in enumerate(ranked, 1)],
        "variance double, alpha double, mean_accuracy double, lowest_accuracy double, position int")


def contest_model_selection(spark: SparkSession, data_dir: str,
                            settings: Sequence[tuple[float, float]] = SETTINGS) -> DataFrame:
    """Which share of feature variance to keep for the best ten-fold accuracy, no reduction included."""
    train, _ = _sets(spark, data_dir)
    return model_selection(train, stratified_folds(train.select("row_id", "Label"), "row_id", "Label", FOLDS, FOLD_SEED),
                           settings)


def read_in_order(frame: DataFrame) -> DataFrame:
    """Add ``_order`` to a frame read from Parquet files: by file name, then by row within the file.

    Spark reads larger files first, so the order in which rows arrive is not the stored one.
    """
    return frame.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_order"))


def submission(template: DataFrame, predictions: DataFrame) -> DataFrame:
    """The template with its Label replaced by the prediction of the same row_id, in order of ``_order``."""
    return template.drop("Label").join(predictions.select("row_id", "Label"), "row_id", "left").orderBy(
        "_order").select("row_id", "Label")


def contest_classify_submit(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whole contest job; writes the submission as header CSV and logs the ten-fold mean accuracy.

    The submission is written in parallel: part files in template order, each with the header line.
    """
    train, test = _sets(spark, data_dir)
    template = read_in_order(read_table(spark, data_dir, "contest_template"))
    projected = projected_sets(train, test).cache()
    folds = stratified_folds(train.select("row_id", "Label"), "row_id", "Label", FOLDS, FOLD_SEED)
    cv = cross_validate(projected, folds)
    mean = cv.select("mean_accuracy").first()
    log.warning("ten-fold mean accuracy: %s", None if mean is None else mean[0])
    sub = submission(template, predict_test(projected))
    target = output or scratch_path(spark, "contest-submission")
    sub.write.mode("errorifexists").option("header", True).csv(target)
    cv.coalesce(1).write.mode("errorifexists").json(f"{target}-cross-validation")
    written = spark.read.option("header", True).schema("row_id bigint, Label int").csv(target)
    place = F.struct(F.col("_metadata.file_name"), F.monotonically_increasing_id())
    return written.withColumn("_place", place).orderBy("_place").drop("_place")
