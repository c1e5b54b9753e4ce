"""Reports that combine or estimate figures, compared with the exact ones."""

import math

from pyspark.sql import functions as F

from roadlens.plans import analysis, city_day, study


def test_headline_tests_equal_the_single_ones(spark, sf0001):
    found = {r.test: r for r in study.hypothesis_report(spark, sf0001).collect()}
    rain = study.welch_ttest_rain(spark, sf0001).first()
    holiday = study.welch_ttest_holiday(spark, sf0001).first()
    order = study.spearman_rain_count(spark, sf0001).first()
    assert found.keys() == {"rain_count", "holiday_severity", "precipitation_count"}
    for name, statistic, alone in (("rain_count", rain.t, rain), ("holiday_severity", holiday.t, holiday),
                                   ("precipitation_count", order.rho, order)):
        assert math.isclose(found[name].statistic, statistic) and math.isclose(found[name].p_value, alone.p_value)
        assert found[name].reject == alone.reject == (alone.p_value < study.ALPHA)


def test_estimated_durations_have_nearly_the_wanted_rank(spark, sf001):
    durations = analysis._durations(spark, sf001)
    found = analysis.approx_duration_quantiles(spark, sf001)
    for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        ranks = (durations.join(found, ["City", "State"]).groupBy("City", "State", "n")
                 .agg(F.count_if(F.col("duration") < F.col(name)).alias("below"),
                      F.count_if(F.col("duration") <= F.col(name)).alias("up_to"))).collect()
        assert ranks
        for r in ranks:
            assert r.below - 1 <= (share + 0.01) * r.n and r.up_to + 1 >= (share - 0.01) * r.n


def test_estimated_ids_are_close_to_the_distinct_ones(spark, sf001):
    exact = {(r.State, r.Year): r for r in city_day.load_accidents(spark, sf001).groupBy(
        "State", F.year("Date").alias("Year")).agg(F.count("*").alias("rows"), F.countDistinct("ID").alias("ids")).collect()}
    found = analysis.approx_distinct_incidents(spark, sf001).collect()
    assert len(found) == len(exact)
    for r in found:
        wanted = exact[r.State, r.Year]
        assert r.rows == wanted.rows and abs(r.approx_ids - wanted.ids) <= max(1, 0.05 * wanted.ids)
