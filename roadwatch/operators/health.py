"""Checkpoint health: which cameras report, which stay silent, and which checkpoints are busiest.

Passages are first reduced to one row per observed (monitor_id, camera_id) pair, so every join
below works on camera-sized inputs, never on passage-sized ones.  Partial aggregation absorbs a
hot monitor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.prepare import DETAIL_COLUMNS, NORMALIZED_PASSAGES_SQL, VALID_CTE


def monitor_summary(passages: DataFrame) -> DataFrame:
    """Per monitor with traffic: its latest area, the distinct cameras that reported, its passages."""
    latest_area = F.max_by(
        F.col("area_id"),
        F.when(F.col("area_id").isNotNull(), F.struct("action_time", "passage_id")))
    return passages.groupBy("monitor_id").agg(
        latest_area.alias("area_id"),
        F.array_sort(F.collect_set("camera_id")).alias("camera_ids"),
        F.count(F.lit(1)).alias("car_count"),
    ).select("monitor_id", "area_id", "camera_ids", F.size("camera_ids").cast("bigint").alias("camera_count"),
             "car_count")


def distinct_registry(registry: DataFrame) -> DataFrame:
    return registry.select("monitor_id", "camera_id").distinct()


def registry_summary(registry: DataFrame) -> DataFrame:
    """Per registered monitor: its distinct cameras and its registry rows including repeats."""
    return registry.groupBy("monitor_id").agg(
        F.array_sort(F.collect_set("camera_id")).alias("camera_ids"),
        F.count(F.lit(1)).alias("registry_rows"),
    ).select("monitor_id", "camera_ids", F.size("camera_ids").cast("bigint").alias("camera_count"),
             "registry_rows")


def observed_pairs(passages: DataFrame) -> DataFrame:
    """Passages per observed (monitor_id, camera_id) pair."""
    return passages.groupBy("monitor_id", "camera_id").agg(F.count(F.lit(1)).alias("passages"))


def camera_status(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registered or observed pair with ``registered``, ``seen`` and its passages."""
    reg = distinct_registry(registry).withColumn("registered", F.lit(True))
    seen = observed_pairs(passages).withColumn("seen", F.lit(True))
    return (reg.join(seen, ["monitor_id", "camera_id"], "full_outer")
            .select("monitor_id", "camera_id",
                    F.coalesce("registered", F.lit(False)).alias("registered"),
                    F.coalesce("seen", F.lit(False)).alias("seen"),
                    F.coalesce("passages", F.lit(0)).alias("passages")))


def _sorted_ids(cond) -> F.Column:
    return F.array_sort(F.collect_list(F.when(cond, F.col("camera_id"))))


def monitor_health(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registered monitor: reporting, silent and unregistered cameras, and its passages."""
    status = camera_status(passages, registry)
    reg, seen = F.col("registered"), F.col("seen")
    per_monitor = status.groupBy("monitor_id").agg(
        F.max("registered").alias("is_registered"),
        _sorted_ids(reg & seen).alias("normal_cameras"),
        _sorted_ids(reg & ~seen).alias("abnormal_cameras"),
        _sorted_ids(~reg & seen).alias("unregistered_ids"),
        F.sum("passages").cast("bigint").alias("car_count"),
    )
    return (per_monitor.where("is_registered")
            .select("monitor_id", (F.size("abnormal_cameras") == 0).alias("is_normal"),
                    "normal_cameras", "abnormal_cameras", "unregistered_ids", "car_count"))


def missing_cameras(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered pairs with no passage at that same monitor and camera."""
    seen = passages.select("monitor_id", "camera_id").distinct()
    return distinct_registry(registry).join(seen, ["monitor_id", "camera_id"], "left_anti")


def camera_read_quality(passages: DataFrame) -> DataFrame:
    """Per camera: typed passages, valid or not, and how many lack a plate, a speed or a time."""
    known = passages.where("monitor_id IS NOT NULL AND camera_id IS NOT NULL")
    no_plate, no_time = F.col("car").isNull(), F.col("action_time").isNull()
    no_speed = F.coalesce(F.col("speed") < 0, F.lit(True))
    return known.groupBy("monitor_id", "camera_id").agg(
        F.count(F.lit(1)).alias("passages"), F.count_if(no_plate).alias("no_plate"), F.count_if(no_speed).alias("no_speed"),
        F.count_if(no_time).alias("no_time"), (F.count_if(no_plate | no_speed | no_time) / F.count(F.lit(1))).alias("faulty_share"))


def registered_monitor_traffic(passages: DataFrame, registry: DataFrame) -> DataFrame:
    """Passages per registered monitor, only those with traffic."""
    monitors = registry.select("monitor_id").distinct()
    counts = passages.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("car_count"))
    return counts.join(monitors, "monitor_id", "left_semi")


def top_monitors(passages: DataFrame, registry: DataFrame, n: int) -> DataFrame:
    """The n busiest registered monitors, ties by monitor_id, with rank 1 to n."""
    if n is None or int(n) < 1:
        raise ValueError("n must be at least 1")
    ranked = (registered_monitor_traffic(passages, registry)
              .orderBy(F.desc("car_count"), F.asc("monitor_id")).limit(int(n)))
    # At most n rows reach this window, so one partition is enough.
    order = Window.orderBy(F.desc("car_count"), F.asc("monitor_id"))
    return ranked.select("monitor_id", "car_count", F.row_number().over(order).alias("rank"))


def top_monitor_details(passages: DataFrame, top: DataFrame) -> DataFrame:
    """Every passage at the given top monitors, once.  ``top`` holds at most n rows."""
    return (passages.join(F.broadcast(top.select("monitor_id")), "monitor_id", "left_semi")
            .select(*DETAIL_COLUMNS))


def health_summary(health: DataFrame) -> DataFrame:
    """One row: normal and abnormal monitor and camera totals, and the abnormal cameras per monitor."""
    entry = F.when(~F.col("is_normal"), F.struct(
        F.col("monitor_id"),
        F.concat(F.col("monitor_id"), F.lit(":"), F.array_join("abnormal_cameras", ",")).alias("text")))
    return health.agg(
        F.count_if(F.col("is_normal")).alias("normal_monitor_count"),
        F.coalesce(F.sum(F.size("normal_cameras")), F.lit(0)).cast("bigint").alias("normal_camera_count"),
        F.count_if(~F.col("is_normal")).alias("abnormal_monitor_count"),
        F.coalesce(F.sum(F.size("abnormal_cameras")), F.lit(0)).cast("bigint").alias("abnormal_camera_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["text"]), "~")
        .alias("abnormal_monitor_camera_infos"),
    )


def date_spine(spark_or_df, start_date, end_date) -> DataFrame:
    """One row per date from start to end inclusive."""
    df = spark_or_df.range(1) if hasattr(spark_or_df, "range") else spark_or_df
    return df.select(F.explode(F.sequence(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"),
                                          F.expr("INTERVAL 1 DAY"))).alias("date"))


def daily_camera_health(passages: DataFrame, registry: DataFrame, start_date=None,
                        end_date=None) -> DataFrame:
    """Per day in the range: registered and reporting cameras and monitors, unregistered passages.

    Without bounds the range runs from the first to the last date with a valid passage.
    """
    reg = distinct_registry(registry)
    reg_per_monitor = reg.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("monitor_cameras"))
    totals = reg.agg(F.count(F.lit(1)).alias("cameras_registered"),
                     F.countDistinct("monitor_id").alias("monitors_registered"))
    # One count per day and camera, then per day and monitor, then per day: the passages are read once.
    pairs = passages.groupBy("date", "monitor_id", "camera_id").agg(F.count(F.lit(1)).alias("n"))
    marked = pairs.join(reg.withColumn("registered", F.lit(True)), ["monitor_id", "camera_id"], "left")
    per_monitor = marked.groupBy("date", "monitor_id").agg(
        F.count("registered").alias("seen"), F.sum(F.when(F.col("registered").isNull(), F.col("n"))).alias("unregistered"))
    per_day = per_monitor.join(reg_per_monitor, "monitor_id", "left").groupBy("date").agg(
        F.sum("seen").alias("cameras_seen"), F.count_if(F.col("seen") == F.col("monitor_cameras")).alias("monitors_normal"),
        F.sum("unregistered").alias("unregistered_passages"))
    if start_date is None or end_date is None:
        bounds = passages.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        lo = F.lit(start_date).cast("date") if start_date is not None else F.col("lo")
        hi = F.lit(end_date).cast("date") if end_date is not None else F.col("hi")
        spine = bounds.where(F.col("lo").isNotNull()).select(
            F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))).alias("date"))
    else:
        spine = date_spine(passages.sparkSession, start_date, end_date)
    # ``totals`` is a single row; joining it on a constant key is a broadcast hash join.
    one = F.lit(1).alias("one")
    return (spine.select("*", one).join(F.broadcast(totals.select("*", one)), "one").drop("one")
            .join(per_day, "date", "left")
            .select("date", "cameras_registered",
                    F.coalesce("cameras_seen", F.lit(0)).cast("bigint").alias("cameras_seen"),
                    "monitors_registered",
                    F.coalesce("monitors_normal", F.lit(0)).cast("bigint").alias("monitors_normal"),
                    F.coalesce("unregistered_passages", F.lit(0)).cast("bigint").alias("unregistered_passages")))


def monitor_area_changes(passages: DataFrame) -> DataFrame:
    """Monitors reporting two or more areas, with when and how often each area was reported."""
    per_area = (passages.where(F.col("area_id").isNotNull())
                .groupBy("monitor_id", "area_id")
                .agg(F.min("action_time").alias("first_seen"), F.max("action_time").alias("last_seen"),
                     F.count(F.lit(1)).alias("passages")))
    areas = F.count(F.lit(1)).over(Window.partitionBy("monitor_id"))
    return per_area.withColumn("areas", areas).where(F.col("areas") >= 2).drop("areas")


# Reference SQL (DuckDB) over the whole table, one constant per query.
MONITOR_SUMMARY_SQL = f"""
WITH {VALID_CTE}
SELECT monitor_id,
       arg_max(area_id, (action_time, passage_id)) FILTER (WHERE area_id IS NOT NULL) AS area_id,
       list_sort(list_distinct(list(camera_id))) AS camera_ids,
       count(DISTINCT camera_id) AS camera_count, count(*) AS car_count
FROM valid GROUP BY monitor_id
"""

REGISTRY_SUMMARY_SQL = """
SELECT monitor_id, list_sort(list_distinct(list(camera_id))) AS camera_ids,
       count(DISTINCT camera_id) AS camera_count, count(*) AS registry_rows
FROM monitor_camera_info GROUP BY monitor_id
"""

_PAIRS_CTE = f"""{VALID_CTE},
reg AS (SELECT DISTINCT monitor_id, camera_id FROM monitor_camera_info),
seen AS (SELECT monitor_id, camera_id, count(*) AS n FROM valid GROUP BY ALL),
status AS (
  SELECT coalesce(r.monitor_id, s.monitor_id) AS monitor_id, coalesce(r.camera_id, s.camera_id) AS camera_id,
         r.monitor_id IS NOT NULL AS registered, s.monitor_id IS NOT NULL AS seen, coalesce(s.n, 0) AS n
  FROM reg r FULL OUTER JOIN seen s ON r.monitor_id = s.monitor_id AND r.camera_id = s.camera_id),
health AS (
  SELECT monitor_id,
         coalesce(list_sort(list(camera_id) FILTER (WHERE registered AND seen)), []) AS normal_cameras,
         coalesce(list_sort(list(camera_id) FILTER (WHERE registered AND NOT seen)), []) AS abnormal_cameras,
         coalesce(list_sort(list(camera_id) FILTER (WHERE NOT registered AND seen)), []) AS unregistered_ids,
         sum(n)::BIGINT AS car_count, bool_or(registered) AS is_registered
  FROM status GROUP BY monitor_id)"""

MONITOR_HEALTH_SQL = f"""
WITH {_PAIRS_CTE}
SELECT monitor_id, len(abnormal_cameras) = 0 AS is_normal, normal_cameras, abnormal_cameras,
       unregistered_ids, car_count
FROM health WHERE is_registered
"""

MISSING_CAMERAS_SQL = f"""
WITH {VALID_CTE}
SELECT DISTINCT r.monitor_id, r.camera_id FROM monitor_camera_info r
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.monitor_id = r.monitor_id AND v.camera_id = r.camera_id)
"""

TOP_MONITORS_SQL = f"""
WITH {VALID_CTE}
SELECT monitor_id, car_count, rank FROM (
  SELECT monitor_id, count(*) AS car_count,
         CAST(row_number() OVER (ORDER BY count(*) DESC, monitor_id) AS INTEGER) AS rank
  FROM valid WHERE monitor_id IN (SELECT monitor_id FROM monitor_camera_info)
  GROUP BY monitor_id) t
WHERE rank <= {{n}}
"""

TOP_MONITOR_DETAILS_SQL = f"""
WITH {VALID_CTE},
top AS ({TOP_MONITORS_SQL.replace(f"WITH {VALID_CTE}", "")})
SELECT passage_id, date, monitor_id, camera_id, car, action_time, speed, road_id
FROM valid WHERE monitor_id IN (SELECT monitor_id FROM top)
"""


DAILY_CAMERA_HEALTH_SQL = f"""
WITH {VALID_CTE},
reg AS (SELECT DISTINCT monitor_id, camera_id FROM monitor_camera_info),
spine AS (SELECT CAST(unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS date FROM valid),
pairs AS (SELECT date, monitor_id, camera_id, count(*) AS n FROM valid GROUP BY ALL),
marked AS (SELECT p.*, r.monitor_id IS NOT NULL AS registered FROM pairs p
           LEFT JOIN reg r ON p.monitor_id = r.monitor_id AND p.camera_id = r.camera_id),
per_day AS (SELECT date, count(*) FILTER (WHERE registered) AS cameras_seen,
                   coalesce(sum(n) FILTER (WHERE NOT registered), 0)::BIGINT AS unregistered_passages
            FROM marked GROUP BY date),
mon AS (SELECT monitor_id, count(*) AS cams FROM reg GROUP BY monitor_id),
per_mon AS (SELECT m.date, count(*) FILTER (WHERE m.seen = mon.cams) AS monitors_normal FROM
            (SELECT date, monitor_id, count(*) AS seen FROM marked WHERE registered GROUP BY ALL) m
            JOIN mon USING (monitor_id) GROUP BY m.date)
SELECT s.date, (SELECT count(*) FROM reg) AS cameras_registered, coalesce(d.cameras_seen, 0) AS cameras_seen,
       (SELECT count(DISTINCT monitor_id) FROM reg) AS monitors_registered,
       coalesce(pm.monitors_normal, 0) AS monitors_normal, coalesce(d.unregistered_passages, 0) AS unregistered_passages
FROM spine s LEFT JOIN per_day d USING (date) LEFT JOIN per_mon pm USING (date)
"""

MONITOR_AREA_CHANGES_SQL = f"""
WITH {VALID_CTE},
per AS (SELECT monitor_id, area_id, min(action_time) AS first_seen, max(action_time) AS last_seen,
               count(*) AS passages FROM valid WHERE area_id IS NOT NULL GROUP BY ALL)
SELECT * FROM per WHERE monitor_id IN (SELECT monitor_id FROM per GROUP BY monitor_id HAVING count(*) >= 2)
"""

CAMERA_READ_QUALITY_SQL = f"""
WITH n AS ({NORMALIZED_PASSAGES_SQL})
SELECT monitor_id, camera_id, count(*) AS passages, count(*) FILTER (car IS NULL) AS no_plate,
       count(*) FILTER (speed IS NULL OR speed < 0) AS no_speed, count(*) FILTER (action_time IS NULL) AS no_time,
       count(*) FILTER (car IS NULL OR speed IS NULL OR speed < 0 OR action_time IS NULL) / count(*) AS faulty_share
FROM n WHERE monitor_id IS NOT NULL AND camera_id IS NOT NULL GROUP BY ALL
"""
