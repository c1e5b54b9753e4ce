"""Physical-plan checks: the work stays in the JVM and scans read only what they need."""

import contextlib
import io

import pytest

from roadlens.plans import city_day


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_incident_scan_is_pruned_and_filtered(spark, sf0001):
    plan = _plan(city_day.load_accidents(spark, sf0001))
    scan = plan[plan.index("Scan parquet"):]
    scan = scan[:scan.index("ReadSchema")] + scan[scan.index("ReadSchema"):].split("\n")[0]
    assert "GreaterThanOrEqual(Start_Time,2016)" in scan and "LessThan(Start_Time,2022)" in scan
    assert "Description" not in scan and "Ingested_At" not in scan


def test_lag_window_is_partitioned_by_city(spark, sf0001):
    plan = _plan(city_day.city_day_dataset(spark, sf0001))
    window = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert window and all("City" in line.split("windowspecdefinition(")[1].split(",")[0] for line in window)
