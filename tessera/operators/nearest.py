"""The nearest other airport of each airport, on a sphere.

Places are points in space on the unit sphere, where neither the poles nor the
180th meridian are special.  Space is cut into cubes; each airport looks into its
own and the 26 around it, which is exact for anything nearer than a cube is wide.
Airports without so near a neighbour look again among wider cubes.  The first cubes
are small enough to hold few places each, and only airports that lie alone, of
which there is room for few in a cube, go on to wider ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.airports import AIRPORTS_VIEW
from tessera.sources.sinks import stored

EARTH_KM = 6371.0
_DECIMAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"
#: Distances below this, 1 mm in kilometres, count as none.
_SAME_KM = 1e-6
#: Points nearer than this on the unit sphere, under 1 mm on Earth, are one spot.
_SAME = 5e-11


def _degrees(text: str, most: int) -> Column:
    value = F.when(F.col(text).rlike(_DECIMAL), F.trim(text).try_cast("double"))
    return F.when(value.between(-most, most), value)


def placed_airports(airports: DataFrame) -> DataFrame:
    """``airport_id, lat, lon`` and the point ``x, y, z`` of each airport with an id and valid coordinates.

    If an id is placed twice, the smaller latitude counts, then the smaller longitude.
    """
    read = airports.select("airport_id", F.struct(_degrees("latitude", 90).alias("lat"), _degrees("longitude", 180).alias("lon")).alias("at"))
    at = (read.where("airport_id is not null and at.lat is not null and at.lon is not null")
          .groupBy("airport_id").agg(F.min("at").alias("at")).select("airport_id", "at.lat", "at.lon"))
    lat, lon = F.radians("lat"), F.radians("lon")
    return at.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def distance_km(lat: Column, lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    h = half(lat, to_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * half(lon, to_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(width: float, shift: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*[(F.floor(F.col(c) / width) + s).alias(c) for c, s in zip("xyz", shift)])


def nearest_alternates(airports: DataFrame, most_in_cube: int = 64, widen: int = 4) -> DataFrame:
    """``airport_id, nearest_id, distance_km`` for each placed airport; both NULL if there is no other.

    Of equally near airports the smallest id counts.
    """
    everywhere = stored(placed_airports(airports), "placed_airports")
    # of airports on one spot, the two smallest ids are all that anyone can be nearest to
    on_spot = Window.partitionBy(*[F.round(F.col(c) / _SAME).alias(c) for c in "xyz"]).orderBy("airport_id")
    targets = stored(everywhere.withColumn("nth", F.row_number().over(on_spot)).where("nth <= 2").drop("nth"), "airport_spots")

    width = 0.5
    while width > _SAME and (targets.groupBy(_cube(width)).count().agg(F.max("count")).first()[0] or 0) > most_in_cube:
        width /= widen
    around = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
    searching, found = everywhere, []
    while True:
        looking = searching.select("*", F.explode(F.array(*[_cube(width, s) for s in around])).alias("cube"))
        there = targets.select(F.col("airport_id").alias("nearest_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
                               _cube(width).alias("cube"))
        km = distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        near = (looking.join(there, "cube").where("airport_id <> nearest_id").withColumn("km", F.when(km >= _SAME_KM, km).otherwise(0.0))
                .groupBy("airport_id").agg(F.min(F.struct(F.round("km", 6).alias("rounded"), "nearest_id", "km")).alias("best")))
        # a straight line of one width spans this distance along the surface
        certain = 2 * EARTH_KM * F.asin(F.lit(min(width / 2, 1.0))) - 2 * _SAME_KM
        last = width >= 2
        step = stored(searching.join(near, "airport_id", "left")
                      .withColumn("done", F.lit(last) | F.coalesce(F.col("best.km") <= certain, F.lit(False))), "nearest_airports")
        found.append(step.where("done").select("airport_id", F.col("best.nearest_id").alias("nearest_id"), F.col("best.km").alias("distance_km")))
        searching = step.where("not done").drop("best", "done")
        if last or searching.isEmpty():
            return reduce(DataFrame.unionAll, found)
        width *= widen


def _degrees_sql(text: str, most: int) -> str:
    return (f"(CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
            f"AND abs(CAST(trim({text}) AS DOUBLE)) <= {most} THEN CAST(trim({text}) AS DOUBLE) END)")


AIRPORT_NEAREST_ALTERNATE_SQL = f"""
WITH read AS (
  SELECT airport_id AS id, {_degrees_sql('latitude', 90)} AS lat, {_degrees_sql('longitude', 180)} AS lon FROM {AIRPORTS_VIEW}),
placed AS (
  SELECT id, lat, lon FROM read WHERE id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY lat, lon) = 1),
pairs AS (
  SELECT a.id, b.id AS other, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM placed a LEFT JOIN placed b ON a.id <> b.id)
SELECT id AS airport_id, other AS nearest_id, CASE WHEN km < 1e-6 THEN 0 ELSE km END AS distance_km
FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY CASE WHEN km < 1e-6 THEN 0 ELSE round(km, 6) END, other) = 1
"""
