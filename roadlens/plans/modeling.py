"""Predicting high-severity days and daily incident counts.

The city-day table is split in date order (first 80 % of rows train), the
preprocessing is fitted on the training rows only, and models are evaluated on
the test rows.  A fixed arithmetic severity score,
(10 * min(AccidentCount, 9) + DayOfWeek) / 100, and the 7-day moving average as
a count forecast serve as model-free baselines for the metric jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.calendar import SEASON_NAMES
from roadlens.operators import features as feat
from roadlens.operators import metrics, models, sampling
from roadlens.plans import city_day
from roadlens.plans.city_day import CITY_DAY_JOB_SQL
from roadlens.session import is_complete, input_path
from roadlens.sources import saved

SPLIT_COLUMNS = ["City", "State", "Date", "Temperature", "Precipitation", "HighSeverityFlag", "AccidentCount",
                 "split"]
TRAIN_FRACTION = 0.8
SEED = 42


def split_table(spark: SparkSession, folder: str, refresh: bool = False) -> DataFrame:
    """Every city-day column plus ``split``, written once per input as Parquet
    and reused: model fitting passes over it many times."""
    path = input_path(spark, "city_day_split", folder, TRAIN_FRACTION)
    build = lambda: sampling.time_split(city_day.city_day_table(spark, folder), TRAIN_FRACTION)
    return saved.reuse_or_build(spark, path, build, refresh=refresh)


def _train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    s = split_table(spark, folder)
    return s.where(F.col("split") == "train"), s.where(F.col("split") == "test")


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.time_split(city_day.city_day_table(spark, folder), TRAIN_FRACTION).select(*SPLIT_COLUMNS)


def split_summary(spark: SparkSession, folder: str) -> DataFrame:
    return time_split(spark, folder).groupBy("split").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"), F.count(F.lit(1)).alias("rows"))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    test = time_split(spark, folder).where(F.col("split") == "test")
    counts = test.groupBy("HighSeverityFlag").agg(F.count(F.lit(1)).alias("rows"))
    total = test.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("rows") / total)


def drop_all_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _train_test(spark, folder)
    return spark.createDataFrame([(c,) for c in feat.all_null_columns(train)], "column_name string")


def _prep(spark: SparkSession, folder: str):
    train, test = _train_test(spark, folder)
    return train, test, feat.fit_prep(train)


def fit_imputers(spark: SparkSession, folder: str) -> DataFrame:
    """Fill values learned on the training split, one row per kept feature."""
    _, _, prep = _prep(spark, folder)
    rows = [(c, None if prep.numeric_fill[c] is None else float(prep.numeric_fill[c]), None) for c in prep.numeric]
    rows += [(c, None, prep.text_fill[c]) for c in prep.categorical]
    return spark.createDataFrame(rows, "column_name string, numeric_fill double, text_fill string")


def one_hot_season(spark: SparkSession, folder: str) -> DataFrame:
    """Season indicators of every split row, categories learned on train."""
    s = split_table(spark, folder)
    prep = feat.fit_prep(s.where(F.col("split") == "train"))
    if "Season" not in prep.categorical:
        prep.categorical = ["Season"]
        prep.text_fill["Season"] = None
        prep.known["Season"] = []
    prep.numeric = []
    encoded = feat.prep_pipeline(prep).getStages()[0].transform(s)
    return encoded.select("City", "State", "Date", "split", *[F.col(f"Season_{v}").cast("int")
                                                             for v in sorted(SEASON_NAMES)])


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = _train_test(spark, folder)
    return feat.class_weight_table(train, feat.CLASS_LABEL)


def stratified_split(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    cd = city_day.city_day_table(spark, folder)
    return sampling.stratified_split(cd, "HighSeverityFlag", TRAIN_FRACTION, seed).select(
        "City", "State", "Date", "HighSeverityFlag", "split")


def oversample(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    train, _ = _train_test(spark, folder)
    return sampling.oversample_minority(train, "HighSeverityFlag", seed).select(
        "City", "State", "Date", "HighSeverityFlag", "AccidentCount")


# --- metrics of the fixed baseline score -----------------------------------

def baseline_score():
    """(10 * min(AccidentCount, 9) + DayOfWeek) / 100 as one double division."""
    return (F.lit(10) * F.least(F.col("AccidentCount"), F.lit(9)) + F.col("DayOfWeek")).cast("double") / 100.0


def scored_test(spark: SparkSession, folder: str) -> DataFrame:
    _, test = _train_test(spark, folder)
    return test.withColumn("label", F.col("HighSeverityFlag")).withColumn("score", baseline_score())


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(scored_test(spark, folder), "label", "score")


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.average_precision(scored_test(spark, folder), "label", "score")


def tune_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_table(scored_test(spark, folder), "label", "score")


def _at_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    scored = scored_test(spark, folder)
    best = metrics.threshold_table(scored, "label", "score").where("best").select("threshold").scalar()
    return metrics.predict_at(scored, "score", best)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(_at_best_threshold(spark, folder), "label")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_report(_at_best_threshold(spark, folder), "label")


def _forecast(spark: SparkSession, folder: str) -> DataFrame:
    _, test = _train_test(spark, folder)
    return test.select("City", "State", "Date", F.col("AccidentCount").cast("double").alias("actual"),
                       F.col("AccidentCount_7d_ma").alias("predicted"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.regression_metrics(_forecast(spark, folder), "actual", "predicted")


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    return _forecast(spark, folder).withColumn("residual", F.col("actual") - F.col("predicted"))


# --- models ----------------------------------------------------------------

def _scores(fitted: models.Fitted, test: DataFrame, label: str) -> DataFrame:
    out = fitted.score(test)
    if fitted.score_col == "probability":
        return out.select("City", "State", "Date", label, models.positive_probability(out).alias("probability"))
    return out.select("City", "State", "Date", F.col(label).cast("bigint").alias(label), "prediction")


_FITTERS = {
    "logistic_regression": lambda train, prep: models.fit_logistic(train, prep),
    "rf_classifier": lambda train, prep: models.fit_random_forest_classifier(train, prep),
    "linear_regression": lambda train, prep: models.fit_linear(train, prep, kind="ols"),
    "rf_regressor": lambda train, prep: models.fit_random_forest_regressor(train, prep),
}


def trained(spark: SparkSession, folder: str, name: str, refresh: bool = False) -> models.Fitted:
    """The fitted pipeline ``name`` for this input.

    Models are trained once per input and parameter set and kept in the model
    store under the work folder; later jobs load the stored copy (its scores
    are identical to a fresh fit with the same seed).  ``refresh`` retrains.
    """
    params = (models.FOREST_TREES, models.FOREST_DEPTH, models.FOREST_SEED, TRAIN_FRACTION)
    path = input_path(spark, "model_store", folder, *params) + f"/{name}"
    if not refresh and is_complete(spark, f"{path}/_complete"):
        return models.load(path)
    train, _, prep = _prep(spark, folder)
    fitted = _FITTERS[name](train, prep)
    models.save(fitted, path)
    return fitted


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    _, test = _train_test(spark, folder)
    return _scores(trained(spark, folder, "logistic_regression"), test, feat.CLASS_LABEL)


def rf_classifier(spark: SparkSession, folder: str) -> DataFrame:
    _, test = _train_test(spark, folder)
    return _scores(trained(spark, folder, "rf_classifier"), test, feat.CLASS_LABEL)


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    _, test = _train_test(spark, folder)
    return _scores(trained(spark, folder, "linear_regression"), test, feat.COUNT_LABEL)


def rf_regressor(spark: SparkSession, folder: str) -> DataFrame:
    _, test = _train_test(spark, folder)
    return _scores(trained(spark, folder, "rf_regressor"), test, feat.COUNT_LABEL)


def ridge_lasso(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    train, test, prep = _prep(spark, folder)
    out = None
    for kind in ("ridge", "lasso"):
        part = _scores(models.fit_linear(train, prep, kind=kind, alpha=alpha), test, feat.COUNT_LABEL)
        part = part.select(F.lit(kind).alias("kind"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def feature_importances(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    pairs = models.feature_importances(trained(spark, folder, "rf_classifier"), k)
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _stored_scores(spark: SparkSession, folder: str, fitted: models.Fitted, test: DataFrame, label: str,
                   tag: str = "latest") -> DataFrame:
    """Score the test split once and keep the scores as a table: metrics and
    comparisons make several passes, and each pass would otherwise ship and
    run the whole model again."""
    path = input_path(spark, "test_scores", folder) + f"/{fitted.name}/{tag}"
    saved.write_parquet(_scores(fitted, test, label), path)
    return spark.read.parquet(path)


def _score_expr(fitted: models.Fitted, scored: DataFrame):
    return models.positive_probability(scored) if fitted.score_col == "probability" else F.col("prediction")


def _save_and_check(spark: SparkSession, folder: str, fitted: models.Fitted, test: DataFrame) -> tuple:
    """Save, reload in a fresh read and compare every test score exactly.

    Both models score the same rows in one pass: the in-memory model's score
    is kept as a column, the reloaded model scores those rows, and any row
    where the two differ fails the check."""
    path = input_path(spark, "persisted_models", folder) + f"/{fitted.name}"
    models.save(fitted, path)
    reloaded = models.load(path)
    first = fitted.score(test)
    first = first.select(*test.columns, _score_expr(fitted, first).alias("_before"))
    second = reloaded.score(first)
    differs = ~F.col("_before").eqNullSafe(_score_expr(reloaded, second))
    same = second.where(differs).isEmpty()
    return fitted.name, test.count(), bool(same)


def persist_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the four models with their preprocessing, reload each and check
    that the reloaded copy scores the test split identically."""
    _, test = _train_test(spark, folder)
    rows = [_save_and_check(spark, folder, trained(spark, folder, name, refresh=True), test) for name in _FITTERS]
    return spark.createDataFrame(rows, "model string, test_rows long, same_after_reload boolean")


def _importances(fitted: models.Fitted, k: int = 20) -> Column:
    """The ``k`` most important features of a forest; null for other models."""
    kind = "array<struct<feature: string, importance: double>>"
    if not fitted.name.startswith("rf_"):
        return F.lit(None).cast(kind)
    return F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(float(v)).alias("importance"))
                     for name, v in models.feature_importances(fitted, k)]).cast(kind)


def _classifier_summary(spark: SparkSession, folder: str, fitted: models.Fitted, test: DataFrame) -> DataFrame:
    scored = _stored_scores(spark, folder, fitted, test, feat.CLASS_LABEL)
    auc = metrics.roc_auc(scored, feat.CLASS_LABEL, "probability").select("auc").scalar()
    ap = metrics.average_precision(scored, feat.CLASS_LABEL, "probability").select("average_precision").scalar()
    tuned = metrics.threshold_table(scored, feat.CLASS_LABEL, "probability").where("best")
    best_t = tuned.select("threshold").scalar()
    predicted = metrics.predict_at(scored, "probability", best_t)
    report = metrics.classification_report(predicted, feat.CLASS_LABEL)
    whole = lambda table: table.agg(F.collect_list(F.struct("*"))).scalar()
    confusion = metrics.confusion_matrix(predicted, feat.CLASS_LABEL)
    acc = report.where(F.col("label") == "accuracy").select("f1").scalar()
    macro = report.where(F.col("label") == "macro avg").select("f1").scalar()
    row = tuned.select(F.lit(fitted.name).alias("model"), auc.alias("roc_auc"), ap.alias("average_precision"),
                       F.col("threshold").alias("best_threshold"), macro.alias("macro_f1"), acc.alias("accuracy"),
                       whole(report).alias("report"), whole(confusion).alias("confusion"),
                       _importances(fitted).alias("importances"))
    return row


def severity_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic and forest classifiers, tune each threshold on the test
    split, save both models and report ROC-AUC, average precision, threshold,
    macro-F1, accuracy, the full classification report, the confusion matrix
    and the forest's importances per model."""
    _, test = _train_test(spark, folder)
    out = None
    for name in ("logistic_regression", "rf_classifier"):
        part = _classifier_summary(spark, folder, trained(spark, folder, name), test)
        out = part if out is None else out.unionByName(part)
    return out


def _values(table: DataFrame, section: str, item: Column, measures: list[str]) -> DataFrame:
    """One row for each of ``measures`` of each row of ``table``."""
    wide = table.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                        *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(["section", "item"], measures, "measure", "value")


def _classifier_values(spark: SparkSession, folder: str, fitted: models.Fitted, test: DataFrame) -> DataFrame:
    label = feat.CLASS_LABEL
    scored = _stored_scores(spark, folder, fitted, test, label, tag="report")
    best = metrics.threshold_table(scored, label, "probability").where("best")
    scores = best.select("threshold", "macro_f1",
                         metrics.roc_auc(scored, label, "probability").select("auc").scalar().alias("roc_auc"),
                         metrics.average_precision(scored, label, "probability").scalar().alias("average_precision"))
    predicted = metrics.predict_at(scored, "probability", best.select("threshold").scalar())
    confusion = (metrics.confusion_matrix(predicted, label).groupBy("actual")
                 .agg(*[F.sum(F.when(F.col("predicted") == p, F.col("count"))).alias(f"predicted_{p}") for p in (0, 1)]))
    out = (_values(scores, "score", F.lit("all"), ["roc_auc", "average_precision", "threshold", "macro_f1"])
           .unionByName(_values(confusion, "confusion", F.col("actual"), ["predicted_0", "predicted_1"]))
           .unionByName(_values(metrics.classification_report(predicted, label), "report", F.col("label"),
                                ["precision", "recall", "f1", "support"])))
    if fitted.name == "rf_classifier":
        pairs = spark.createDataFrame(models.feature_importances(fitted, k=None), "feature string, importance double")
        out = out.unionByName(_values(pairs, "importance", F.col("feature"), ["importance"]))
    return out.select(F.lit(fitted.name).alias("model"), "*")


def severity_models_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both severity classifiers afresh and report each on the test split, one value per row.

    Sections: ranking scores with the tuned threshold, the confusion matrix and
    the per-class report at that threshold, and the forest's importances.
    """
    _, test = _train_test(spark, folder)
    linear, forest = (_classifier_values(spark, folder, trained(spark, folder, name, refresh=True), test)
                      for name in ("logistic_regression", "rf_classifier"))
    return linear.unionByName(forest)


def count_regressor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fit least squares and the forest for daily counts, save both and report
    MAE, MSE, RMSE and R^2 on the test split."""
    _, test = _train_test(spark, folder)
    out = None
    for name in ("linear_regression", "rf_regressor"):
        fitted = trained(spark, folder, name)
        scored = _stored_scores(spark, folder, fitted, test, feat.COUNT_LABEL)
        part = metrics.regression_metrics(scored, feat.COUNT_LABEL, "prediction").select(
            F.lit(fitted.name).alias("model"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

_SPLIT_CTE = f"""
WITH cd AS ({CITY_DAY_JOB_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY Date, City, State, Temperature NULLS FIRST,
                                   Precipitation NULLS FIRST) AS rn, count(*) OVER () AS n FROM cd),
s AS (SELECT *, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM o),
t AS (SELECT *, HighSeverityFlag AS label,
             CAST(10 * least(AccidentCount, 9) + DayOfWeek AS DOUBLE) / 100.0 AS score
      FROM s WHERE split = 'test')"""

TIME_SPLIT_SQL = _SPLIT_CTE + """
SELECT City, State, Date, Temperature, Precipitation, HighSeverityFlag, AccidentCount, split FROM s"""

SPLIT_SUMMARY_SQL = _SPLIT_CTE + """
SELECT split, min(Date) AS first_date, max(Date) AS last_date, count(*) AS rows FROM s GROUP BY split"""

CLASS_BALANCE_SQL = _SPLIT_CTE + """
SELECT HighSeverityFlag, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM t GROUP BY 1"""

CLASS_WEIGHTS_SQL = _SPLIT_CTE + """
SELECT HighSeverityFlag, count(*) AS rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM s WHERE split = 'train' GROUP BY 1"""

ROC_AUC_SQL = _SPLIT_CTE + """
, per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
          FROM t GROUP BY score),
cum AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS below FROM per)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM cum"""

AVERAGE_PRECISION_SQL = _SPLIT_CTE + """
, per AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) AS n FROM t GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(n) OVER (ORDER BY score DESC) AS seen,
               sum(pos) OVER () AS P FROM per)
SELECT CASE WHEN max(P) > 0 THEN sum(pos / P * (tp / seen)) END AS average_precision FROM cum"""

_THRESHOLDS_SQL = "SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)"

_MACRO_F1_CTE = _SPLIT_CTE + f"""
, th AS ({_THRESHOLDS_SQL}),
c AS (SELECT threshold,
             count(t.label) FILTER (WHERE label = 1 AND score >= threshold) AS tp,
             count(t.label) FILTER (WHERE label = 0 AND score >= threshold) AS fp,
             count(t.label) FILTER (WHERE label = 1 AND score < threshold) AS fn,
             count(t.label) FILTER (WHERE label = 0 AND score < threshold) AS tn
      FROM th LEFT JOIN t ON TRUE GROUP BY threshold),
f AS (SELECT threshold,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
             CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
             (tp + fn + fp > 0)::INT AS has1, (tn + fp + fn > 0)::INT AS has0 FROM c),
m AS (SELECT threshold,
             ((CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END) * has1 +
              (CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END) * has0)
             / greatest(has1 + has0, 1) AS macro_f1 FROM f)"""

TUNE_THRESHOLD_SQL = _MACRO_F1_CTE + """
SELECT CAST(threshold AS DOUBLE) AS threshold, macro_f1,
       row_number() OVER (ORDER BY macro_f1 DESC, threshold) = 1 AS best FROM m"""

CONFUSION_MATRIX_SQL = _MACRO_F1_CTE + """
, best AS (SELECT threshold FROM m ORDER BY macro_f1 DESC, threshold LIMIT 1),
pr AS (SELECT label AS actual, CASE WHEN score >= (SELECT threshold FROM best) THEN 1 ELSE 0 END AS predicted
       FROM t),
grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (0), (1)) x(a), (VALUES (0), (1)) y(p))
SELECT g.actual, g.predicted, count(pr.actual) AS count
FROM grid g LEFT JOIN pr ON pr.actual = g.actual AND pr.predicted = g.predicted
GROUP BY g.actual, g.predicted"""

REGRESSION_METRICS_SQL = _SPLIT_CTE + """
SELECT count(*) AS n, avg(abs(AccidentCount - AccidentCount_7d_ma)) AS mae,
       avg(power(AccidentCount - AccidentCount_7d_ma, 2)) AS mse,
       sqrt(avg(power(AccidentCount - AccidentCount_7d_ma, 2))) AS rmse,
       CASE WHEN var_pop(AccidentCount) > 0 THEN 1 - sum(power(AccidentCount - AccidentCount_7d_ma, 2))
            / (var_pop(AccidentCount) * count(*)) END AS r2
FROM t"""

RESIDUALS_SQL = _SPLIT_CTE + """
SELECT City, State, Date, CAST(AccidentCount AS DOUBLE) AS actual, AccidentCount_7d_ma AS predicted,
       AccidentCount - AccidentCount_7d_ma AS residual FROM t"""

_NUMERIC_FEATURES = ["Month", "DayOfWeek", "is_weekend", "Is_Holiday", "Temperature", "Precipitation", "is_rainy",
                     "AccidentCount_lag1", "AccidentCount_7d_ma"]

DROP_ALL_NULL_COLUMNS_SQL = _SPLIT_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name FROM s WHERE split = 'train' HAVING count({c}) = 0"
    for c in ["Month", "DayOfWeek", "is_weekend", "Is_Holiday", "Season", "Temperature", "Precipitation", "is_rainy",
              "AccidentCount_lag1", "AccidentCount_7d_ma"])

FIT_IMPUTERS_SQL = _SPLIT_CTE + """
, tr AS (SELECT * FROM s WHERE split = 'train'),
m AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS numeric_fill, "
    f"CAST(NULL AS VARCHAR) AS text_fill, count({c}) AS n FROM tr" for c in _NUMERIC_FEATURES) + """
  UNION ALL
  SELECT 'Season', NULL, (SELECT Season FROM tr WHERE Season IS NOT NULL GROUP BY Season
                          ORDER BY count(*) DESC, Season LIMIT 1), count(Season) FROM tr)
SELECT column_name, numeric_fill, text_fill FROM m WHERE n > 0"""

ONE_HOT_SEASON_SQL = _SPLIT_CTE + """
, fill AS (SELECT Season AS f FROM s WHERE split = 'train' AND Season IS NOT NULL GROUP BY Season
           ORDER BY count(*) DESC, Season LIMIT 1),
filled AS (SELECT s.*, coalesce(Season, (SELECT f FROM fill)) AS fs FROM s),
known AS (SELECT DISTINCT fs FROM filled WHERE split = 'train' AND fs IS NOT NULL)
SELECT City, State, Date, split,""" + ",".join(
    f"\n       CAST(CASE WHEN fs = '{v}' AND '{v}' IN (SELECT fs FROM known) THEN 1 ELSE 0 END AS INTEGER)"
    f" AS Season_{v}" for v in sorted(["Winter", "Spring", "Summer", "Fall"])) + """
FROM filled"""

CLASSIFICATION_REPORT_SQL = _MACRO_F1_CTE + """
, best AS (SELECT threshold FROM m ORDER BY macro_f1 DESC, threshold LIMIT 1),
pr AS (SELECT label AS a, CASE WHEN score >= (SELECT threshold FROM best) THEN 1 ELSE 0 END AS p FROM t),
cm AS (SELECT count(*) FILTER (WHERE a = 0 AND p = 0) AS c00, count(*) FILTER (WHERE a = 0 AND p = 1) AS c01,
             count(*) FILTER (WHERE a = 1 AND p = 0) AS c10, count(*) FILTER (WHERE a = 1 AND p = 1) AS c11 FROM pr),
k AS (SELECT '0' AS label, c00 AS tp, c10 AS fp, c01 AS fn, c00 + c01 AS support, c00 + c10 + c01 > 0 AS present FROM cm
      UNION ALL
      SELECT '1', c11, c01, c10, c10 + c11, c11 + c01 + c10 > 0 FROM cm),
rates AS (SELECT label, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall, support, present FROM k),
scores AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
      FROM rates)
SELECT label, precision, recall, f1, support FROM scores WHERE present
UNION ALL
SELECT 'accuracy', NULL, NULL, (SELECT (c00 + c11) / (c00 + c01 + c10 + c11) FROM cm), (SELECT sum(support) FROM scores)
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT sum(support) FROM scores) FROM scores WHERE present
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM scores"""
