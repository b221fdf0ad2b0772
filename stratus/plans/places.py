"""Reports that look at places: today's weather of each, and readings beside those nearby."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import epoch_date, is_extreme

DAY = 86400
#: Radius of the earth taken as a sphere, in km.
EARTH_KM = 6371
#: Edge of a block of places that are compared together, in largest distances of neighbours.
BLOCK = 8
#: Hours of a block, and distances, that are looked at together.
TIMES, COMPARED = 24, 1 << 20


def todays_weather(joined: DataFrame) -> DataFrame:
    """Per location of the reconciled hours (with time_unix): its latest hour, the UTC day so far,
    and the temperature's change since the same hour of the day before (null without that hour).

    Hours are first summed up by day, each day keeping its temperatures by hour, so yesterday's
    reading comes from the day before the latest one and the history isn't joined with itself.
    """
    latest = F.max_by(F.struct(F.col("Temp").alias("temp"), F.col("Feels_Like").alias("feels_like"), "condition_text", "wind_dir"), "time_unix")
    days = joined.groupBy("location_id", epoch_date(F.col("time_unix")).alias("date")).agg(
        F.max("time_unix").alias("latest_epoch"), latest.alias("latest"),
        F.min("Temp").alias("min_temp"), F.max("Temp").alias("max_temp"), F.sum("precip_in").alias("total_precip_in"),
        F.max("gust_mph").alias("max_gust_mph"), F.bool_or(is_extreme(F.col("gust_mph"), F.col("Temp"))).alias("extreme"),
        F.map_from_entries(F.collect_list(F.struct("time_unix", "Temp"))).alias("temps"),  # 24 hours at most
    )
    newest_first = Window.partitionBy("location_id").orderBy(F.desc("date"))
    today = days.withColumns({"_place": F.row_number().over(newest_first), "before": F.lead("temps").over(newest_first)}).where("_place = 1")
    change = F.col("latest.temp") - F.try_element_at("before", F.col("latest_epoch") - DAY)
    return today.select(
        "location_id", "date", "latest_epoch", "latest.*", "min_temp", "max_temp", "total_precip_in", "max_gust_mph", "extreme",
        change.alias("temp_change"),
    )


def distance_km(lat: np.ndarray, lon: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Great-circle distance of every first place (rows) to every second one (columns), in radians."""
    lat, lon = lat[:, None], lon[:, None]
    across, along = np.sin((lats - lat) / 2), np.sin((lons - lon) / 2)
    return 2 * EARTH_KM * np.arcsin(np.minimum(1, np.sqrt(across * across + np.cos(lat) * np.cos(lats) * along * along)))


def _points(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Places as points in space, in km."""
    return EARTH_KM * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def nearby(lat: np.ndarray, lon: np.ndarray, own: np.ndarray, km: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the places marked as ``own``, its index and those of the others at most ``km`` away.

    Places are sorted into cubes with edges of ``km``, and those of a cube are compared with what
    lies at most ``km`` from it.  A straight line is never longer than the way on the ground, so
    none is missed, near the poles and across the 180th meridian included.
    """
    points = _points(lat, lon)
    mine = np.flatnonzero(own)
    cubes, cube = np.unique(np.floor(points[mine] / km), axis=0, return_inverse=True)
    for k, corner in enumerate(cubes):
        around = np.flatnonzero(((points >= (corner - 1.001) * km) & (points <= (corner + 2.001) * km)).all(1))
        inside, step = mine[cube.ravel() == k], max(1, COMPARED // len(around))
        for first in range(0, len(inside), step):
            some = inside[first : first + step]
            for i, near in zip(some, distance_km(lat[some], lon[some], lat[around], lon[around]) <= km):
                others = around[near]
                yield i, others[others != i]


def _medians(hours: pa.Table, km: float) -> pa.Table:
    """The number of neighbours and their median temperature for each own row of a block's ``hours``."""
    place_id, time, temp, lat, lon, own = (hours.column(c).to_numpy() for c in ("location_id", "time_unix", "Temp", "lat", "lon", "own"))
    times, slot = np.unique(time, return_inverse=True)
    count, median = np.zeros(len(time), np.int64), np.full(len(time), np.nan)
    for start in range(0, len(times), TIMES):
        rows = np.flatnonzero((slot >= start) & (slot < start + TIMES))
        _, where, place = np.unique(place_id[rows], return_index=True, return_inverse=True)
        where = rows[where]
        row_of = np.full((len(where), min(TIMES, len(times) - start)), -1)
        row_of[place, slot[rows] - start] = rows
        temps = np.where(row_of >= 0, temp[row_of], np.nan)
        for i, others in nearby(np.radians(lat[where]), np.radians(lon[where]), own[where], km):
            at = np.flatnonzero(row_of[i] >= 0)
            held = (row_of[others][:, at] >= 0).sum(0)
            at, held = at[held > 0], held[held > 0]
            if len(at):
                ordered, column = np.sort(temps[others][:, at], 0), np.arange(len(at))  # missing ones last
                count[row_of[i, at]] = held
                median[row_of[i, at]] = ordered[(held - 1) // 2, column] / 2 + ordered[held // 2, column] / 2
    mine = np.flatnonzero(own)
    kept = hours.select(["location_id", "time_unix", "Temp"]).take(mine)
    return kept.append_column("neighbours", pa.array(count[mine])).append_column("neighbour_temp", pa.array(median[mine], mask=count[mine] == 0))


def in_blocks(places: DataFrame, km: float) -> DataFrame:
    """``places`` (location_id, lat, lon) in each block that they lie in (own) or at most ``km`` from.

    Blocks are cubes in space with edges of ``BLOCK`` times ``km``; only those with places of their own count.
    """
    lat, lon, edge = F.radians("lat"), F.radians("lon"), BLOCK * km
    point = [c * EARTH_KM for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    blocks = places.withColumn("home", F.struct(*[F.floor(c / edge).alias(n) for c, n in zip(point, "xyz")]))
    reached = blocks.withColumns({f"_{n}": c for c, n in zip(point, "xyz")})
    for n in "xyz":
        ends = [F.floor((F.col(f"_{n}") + way * 1.001 * km) / edge) for way in (-1, 1)]
        reached = reached.withColumn(n, F.explode(F.sequence(*ends)))
    reached = reached.select("location_id", "lat", "lon", F.struct("x", "y", "z").alias("block"), "home")
    held = blocks.select(F.col("home").alias("block")).distinct()
    return reached.join(held, "block", "left_semi").select("location_id", "lat", "lon", "block", (F.col("block") == F.col("home")).alias("own"))


def neighbour_check(joined: DataFrame, coordinates: DataFrame, km: float = 250) -> DataFrame:
    """Each reconciled hour (with time_unix) of a located place beside the median temperature of
    the places at most ``km`` away at that hour.

    Hours are compared within blocks of space and days, so what is shuffled grows with the hours
    and not with the number of pairs of neighbours.
    """
    places = in_blocks(coordinates.where("resolved").select("location_id", "lat", "lon"), km)
    hours = joined.select("location_id", "time_unix", "Temp").join(places, "location_id")
    found = hours.groupBy("block", epoch_date(F.col("time_unix"))).applyInArrow(
        lambda block: _medians(block, km), "location_id long, time_unix long, Temp double, neighbours long, neighbour_temp double"
    )
    return found.withColumn("deviation", F.col("Temp") - F.col("neighbour_temp"))
