"""Nearest weather station for each incident, without comparing all pairs.

Stations are indexed on a latitude/longitude grid.  An incident looks at the
stations in its own cell and the eight around it; if the nearest of them is
closer than the edge of that 3x3 block, no station outside can be nearer and
the answer is final.  Otherwise the incident moves to a coarser grid.  The
last level's block spans the whole globe, so every incident gets an exact
answer, and in practice almost all are settled at the finest level.

Candidates of each cell travel as one array, so incidents are never grouped
or shuffled by incident: each incident row is joined to exactly one cell row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cell sizes in degrees, finest first; each divides 360, so no cell at the date line is narrower.
# The last covers the globe in one block.
GRID_LEVELS = [0.5, 2.0, 8.0, 36.0, 180.0]


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cells(size: float):
    n_lat = math.ceil(180.0 / size)
    n_lng = math.ceil(360.0 / size)
    return n_lat, n_lng


def _cell_of(lat: Column, lng: Column, size: float):
    n_lat, n_lng = _cells(size)
    i = F.least(F.floor((lat + 90.0) / size), F.lit(n_lat - 1)).cast("int")
    j = F.pmod(F.floor((lng + 180.0) / size).cast("int"), F.lit(n_lng))
    return i, j


def station_cells(stations: DataFrame, size: float, code: str = "Station", lat: str = "Latitude",
                  lng: str = "Longitude", same: tuple[str, ...] = ()) -> DataFrame:
    """Per grid cell (and values of ``same``), the stations of its 3x3 block as an array of structs."""
    n_lat, n_lng = _cells(size)
    i, j = _cell_of(F.col(lat), F.col(lng), size)
    s = stations.select(F.struct(F.col(lat).alias("lat"), F.col(lng).alias("lng"),
                                 F.col(code).alias("code")).alias("st"), i.alias("i"), j.alias("j"), *same)
    offsets = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    s = s.select("st", F.explode(offsets).alias("o"), "i", "j", *same)
    s = s.select("st", (F.col("i") + F.col("o.di")).alias("_ci"),
                 F.pmod(F.col("j") + F.col("o.dj"), F.lit(n_lng)).alias("_cj"), *same)
    s = s.where((F.col("_ci") >= 0) & (F.col("_ci") < n_lat)).distinct()
    return s.groupBy("_ci", "_cj", *same).agg(F.collect_list("st").alias("cands"))


def _meridian_gap_km(lat: Column, dlng_deg: Column) -> Column:
    """Lower bound of the distance from a point to a meridian dlng degrees away."""
    near = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(dlng_deg))) * EARTH_RADIUS_KM
    pole = F.radians(90.0 - F.abs(lat)) * EARTH_RADIUS_KM
    return F.when(dlng_deg <= 90.0, near).otherwise(pole)


def _covered_km(lat: Column, lng: Column, size: float) -> Column:
    """Distance from the point to the edge of its cell's 3x3 block (inf when
    the block covers everything in that direction)."""
    n_lat, n_lng = _cells(size)
    i, j = _cell_of(lat, lng, size)
    inf = F.lit(float("inf"))
    top = (i + 2) * size - 90.0
    bottom = (i - 1) * size - 90.0
    north = F.when(top >= 90.0, inf).otherwise(F.radians(top - lat) * EARTH_RADIUS_KM)
    south = F.when(bottom <= -90.0, inf).otherwise(F.radians(lat - bottom) * EARTH_RADIUS_KM)
    if n_lng <= 3:
        ew = inf
    else:
        east = (j + 2) * size - 180.0 - lng
        west = lng - ((j - 1) * size - 180.0)
        ew = F.least(_meridian_gap_km(lat, east), _meridian_gap_km(lat, west))
    return F.least(north, south, ew)


def nearest_station(points: DataFrame, stations: DataFrame, work: str, lat: str = "Start_Lat",
                    lng: str = "Start_Lng", levels=GRID_LEVELS, same: tuple[str, ...] = ()) -> DataFrame:
    """``points`` plus Station and distance_km of the nearest station (ties to
    the smallest code).  Points must have valid coordinates.  Only stations with
    the point's values in the columns ``same`` count; without one, both are null.

    Each level's result is written under ``work`` once, so the points are
    scanned a single time and only unresolved ones go on to coarser levels.
    """
    spark = points.sparkSession
    keep = points.columns
    pending = points
    parts = []
    for n, size in enumerate(levels):
        last = n == len(levels) - 1
        cells = station_cells(stations, size, same=same)
        i, j = _cell_of(F.col(lat), F.col(lng), size)
        located = pending.withColumn("_ci", i).withColumn("_cj", j)
        joined = located.join(cells, ["_ci", "_cj", *same], "left")
        best = F.array_min(F.transform(F.col("cands"), lambda s: F.struct(
            haversine_km(F.col(lat), F.col(lng), s["lat"], s["lng"]).alias("d"), s["code"].alias("code"))))
        cover = _covered_km(F.col(lat), F.col(lng), size)
        done = F.lit(True) if last else F.coalesce(best.getField("d") < cover, F.lit(False))
        scored = joined.select(*keep, best.alias("_best"), done.alias("_done"))
        path = f"{work}/level={n}"
        scored.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        parts.append(stored.where("_done").select(*keep, F.col("_best.code").alias("Station"),
                                                  F.col("_best.d").alias("distance_km")))
        pending = stored.where(~F.col("_done")).select(*keep)
        if last or pending.isEmpty():
            break
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
