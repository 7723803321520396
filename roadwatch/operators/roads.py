"""Road flow per named area: passages per road with per-checkpoint counts, and the busiest roads.

Counts are taken per (area, road, monitor) first, which partial aggregation reduces map-side,
so the later per-road map is built from at most one entry per monitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions import packed as K
from roadwatch.operators.prepare import VALID_CTE

# Flow levels by passages on a road: above 170, 161-170, 151-160, the rest.
FLOW_LEVELS = [(170, "A LEVEL"), (160, "B LEVEL"), (150, "C LEVEL")]
LOWEST_LEVEL = "D LEVEL"


def enrich_area(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Passages with their area name; passages of unknown or NULL areas drop out.

    The area dimension is small; Spark broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    return passages.join(areas.select("area_id", "area_name"), "area_id", "inner")


def _counts_to_map(counts: DataFrame, keys: list[str]) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct(F.col("monitor_id"), F.col("n"))))
    return counts.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("car_count"),
        F.map_from_entries(entries).alias("monitor_infos"))


def area_road_flow(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Passages per (area_name, road_id) and a map from each monitor on that road to its passages."""
    rows = enrich_area(passages.where(F.col("road_id").isNotNull()), areas)
    counts = rows.groupBy("area_name", "road_id", "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    return _counts_to_map(counts, ["area_name", "road_id"])


def area_road_flow_salted(passages: DataFrame, areas: DataFrame, salts: int = 10) -> DataFrame:
    """``area_road_flow`` in two phases over a salted key, for a hot area or road.

    Phase one counts per (salt, area, road, monitor), spreading a hot key over ``salts`` tasks;
    phase two drops the salt and adds the partial counts.  Keys stay separate columns.
    """
    if int(salts) < 1:
        raise ValueError("salts must be at least 1")
    rows = enrich_area(passages.where(F.col("road_id").isNotNull()), areas)
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("passage_id"), F.lit(int(salts))))
    phase1 = salted.groupBy("salt", "area_name", "road_id", "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    phase2 = phase1.groupBy("area_name", "road_id", "monitor_id").agg(F.sum("n").alias("n"))
    return _counts_to_map(phase2, ["area_name", "road_id"])


def flow_level(count_col) -> F.Column:
    expr = None
    for floor, label in FLOW_LEVELS:
        expr = F.when(count_col > floor, label) if expr is None else expr.when(count_col > floor, label)
    return expr.otherwise(LOWEST_LEVEL)


def area_top_roads(flow: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest roads per area name, ties by road_id as text, with rank and flow level."""
    w = Window.partitionBy("area_name").orderBy(F.desc("car_count"), F.asc("road_id"))
    return (flow.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
            .select("area_name", "road_id", "car_count", "monitor_infos", "rank",
                    flow_level(F.col("car_count")).alias("flow_level")))


def daily_packed_flow(passages: DataFrame, areas: DataFrame) -> DataFrame:
    """Per date, area and road: the day's passages and its per-monitor counts as packed text."""
    rows = enrich_area(passages.where(F.col("road_id").isNotNull()), areas)
    counts = rows.groupBy("date", "area_name", "road_id", "monitor_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("date", "area_name", "road_id").agg(
        F.sum("n").cast("bigint").alias("car_count"),
        K.pack_counts(F.array_sort(F.collect_list(F.struct(F.col("monitor_id").alias("id"), F.col("n")))))
        .alias("monitor_infos"))


def merge_monitor_counts(packed: DataFrame, keys: list[str], counts_col: str = "monitor_infos",
                         total_col: str = "car_count") -> DataFrame:
    """Merge packed frequency lists per key: counts of the same id add up, a bare id weighs 1.

    The lists are exploded and re-aggregated, so the merge is a distributed sum by (key, id).
    """
    totals = packed.groupBy(*keys).agg(F.sum(total_col).cast("bigint").alias("car_count"))
    entries = (packed.select(*keys, F.explode(K.unpack_counts(F.col(counts_col))).alias("e"))
               .groupBy(*keys, F.col("e.id").alias("monitor_id")).agg(F.sum("e.n").alias("n")))
    maps = entries.groupBy(*keys).agg(F.map_from_entries(
        F.array_sort(F.collect_list(F.struct("monitor_id", "n")))).alias("monitor_infos"))
    return totals.join(maps, keys, "left").select(*keys, "car_count", "monitor_infos")


AREA_ROAD_FLOW_SQL = f"""
WITH {VALID_CTE},
c AS (SELECT a.area_name, v.road_id, v.monitor_id, count(*) AS n
      FROM valid v JOIN area_info a ON v.area_id = a.area_id WHERE v.road_id IS NOT NULL GROUP BY ALL)
SELECT area_name, road_id, sum(n)::BIGINT AS car_count, map_from_entries(list((monitor_id, n))) AS monitor_infos
FROM c GROUP BY ALL
"""

AREA_TOP_ROADS_SQL = f"""
SELECT area_name, road_id, car_count, monitor_infos, rank,
       CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY area_name ORDER BY car_count DESC, road_id) AS INTEGER) AS rank
      FROM ({AREA_ROAD_FLOW_SQL}) f) t
WHERE rank <= 3
"""
