import math

import numpy as np

from roadlens.operators import spatial


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_station_matches_brute_force(spark, scratch):
    rng = np.random.default_rng(9)
    stations = [(f"K{i:04d}", float(rng.uniform(20, 50)), float(rng.uniform(-125, -70))) for i in range(60)]
    stations += [("KPOLE", 89.9, 10.0), ("KDATE", 0.0, 179.9), ("KTIE1", 10.0, 10.0), ("KTIE0", 10.0, 10.0)]
    points = [(f"p{i}", float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(300)]
    points += [("near_pole", 89.0, -170.0), ("across_date_line", 0.0, -179.9), ("tie", 10.0, 10.0),
               ("tie", 10.0, 10.0), ("zero", 0.0, 0.0)]
    st = spark.createDataFrame(stations, "Station string, Latitude double, Longitude double")
    pts = spark.createDataFrame(points, "ID string, Start_Lat double, Start_Lng double")
    got = sorted((r.ID, r.Station, round(r.distance_km, 6))
                 for r in spatial.nearest_station(pts, st, scratch).collect())
    expected = []
    for pid, la, lo in points:
        d, code = min((_haversine(la, lo, s[1], s[2]), s[0]) for s in stations)
        expected.append((pid, code, round(d, 6)))
    assert got == sorted(expected)


def test_nearest_station_looks_across_the_date_line(spark, scratch):
    st = spark.createDataFrame([("KWEST", 0.0, 165.0), ("KEAST", 0.0, -160.0)],
                               "Station string, Latitude double, Longitude double")
    pts = spark.createDataFrame([("p", 0.0, -179.0)], "ID string, Start_Lat double, Start_Lng double")
    assert [r.Station for r in spatial.nearest_station(pts, st, scratch).collect()] == ["KWEST"]
