"""Reports of fitted models, checked against the laws that tie their values together."""

import math

from pyspark.sql import functions as F
from roadlens.plans import modeling


def test_values_of_both_severity_models_agree(spark, sf0001):
    rows = modeling.severity_models_report(spark, sf0001).collect()
    value = {(r.model, r.section, r.item, r.measure): r.value for r in rows}
    assert len(value) == len(rows)
    test = modeling.time_split(spark, sf0001).where("split = 'test'")
    actual = {str(r.HighSeverityFlag): r["count"] for r in test.groupBy("HighSeverityFlag").agg(
        F.count("*").alias("count")).collect()}
    for model in ("logistic_regression", "rf_classifier"):
        counts = {a: [value[model, "confusion", a, f"predicted_{p}"] for p in (0, 1)] for a in "01"}
        assert {a: sum(c) for a, c in counts.items()} == {a: actual.get(a, 0) for a in "01"}
        hits = counts["0"][0] + counts["1"][1]
        assert math.isclose(value[model, "report", "accuracy", "f1"], hits / test.count())
        assert value[model, "report", "accuracy", "precision"] is None
        assert math.isclose(value[model, "report", "macro avg", "f1"], value[model, "score", "all", "macro_f1"])
        assert 0 <= value[model, "score", "all", "roc_auc"] <= 1
    importances = [r.value for r in rows if r.section == "importance"]
    assert min(importances) >= 0 and math.isclose(sum(importances), 1)
    assert {r.model for r in rows if r.section == "importance"} == {"rf_classifier"}


def test_saved_models_score_alike_after_reloading(spark, sf0001):
    rows = modeling.persist_models(spark, sf0001).collect()
    assert {r.model for r in rows} == {"logistic_regression", "rf_classifier", "linear_regression", "rf_regressor"}
    assert all(r.same_after_reload for r in rows)
    assert {r.test_rows for r in rows} == {modeling.time_split(spark, sf0001).where("split = 'test'").count()}


def test_classifier_summary_agrees_with_its_confusion_matrix(spark, sf0001):
    for row in modeling.severity_classifier_job(spark, sf0001).collect():
        counts = {(c.actual, c.predicted): c["count"] for c in row.confusion}
        hits = sum(n for (actual, predicted), n in counts.items() if actual == predicted)
        assert math.isclose(row.accuracy, hits / sum(counts.values()))
        assert 0 <= row.roc_auc <= 1 and 0 <= row.average_precision <= 1
        assert (row.importances is None) == (row.model == "logistic_regression")


def test_regressor_errors_follow_from_their_predictions(spark, sf0001):
    found = {r.model: r for r in modeling.count_regressor_job(spark, sf0001).collect()}
    for name in ("linear_regression", "rf_regressor"):
        scored = getattr(modeling, name)(spark, sf0001)
        error = F.col("AccidentCount") - F.col("prediction")
        mae, mse = scored.agg(F.avg(F.abs(error)), F.avg(error * error)).first()
        assert math.isclose(found[name].mae, mae) and math.isclose(found[name].rmse, math.sqrt(mse))
