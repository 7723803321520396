"""Task-driven jobs: read a task's parameters, run its analysis, store the rows under its id.

Every job collects only its task's one parameter row to the Spark driver; the date range then
becomes a literal filter that reaches the scan.  Results go to per-task result tables (see
``roadwatch.sources.results``), where a rerun replaces the task's earlier rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import cooccurrence as CO
from roadwatch.operators import funnel as FU
from roadwatch.operators import health as H
from roadwatch.operators import prepare as P
from roadwatch.operators import roads as RD
from roadwatch.operators import sampling as SA
from roadwatch.operators import speed as S
from roadwatch.operators import trajectories as TJ
from roadwatch.operators import watchlist as W
from roadwatch.plans import tasks as TK
from roadwatch.sources import results as RS
from roadwatch.sources import tables as T

AREA_A, AREA_B = "01", "02"


def _tag(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(int(task_id)).cast("bigint").alias("task_id"), *df.columns)


def _require_valid(params) -> None:
    if not params["is_valid"]:
        raise ValueError(f"task {params['task_id']} cannot run: {params['error']}")


def _passages(spark: SparkSession, folder: str, params) -> DataFrame:
    return P.valid_passages(T.raw_passages(spark, folder), params["start_date"], params["end_date"])


@contextmanager
def _kept_passages(spark: SparkSession, folder: str, params) -> Iterator[DataFrame]:
    """The task's passages, cleaned once for all result tables of a job."""
    passages = _passages(spark, folder, params).persist()
    try:
        yield passages
    finally:
        passages.unpersist()


def checkpoint_health_job(spark: SparkSession, folder: str, task_id: int, root: str | None = None) -> DataFrame:
    """Health summary, busiest monitors and their passages for one monitor_state task."""
    params = TK.task_params(spark, folder, task_id)
    _require_valid(params)
    root = root or RS.results_root(spark)
    registry = T.registry(spark, folder)
    with _kept_passages(spark, folder, params) as passages:
        health = H.monitor_health(passages, registry)
        summary = H.health_summary(health)
        top = H.top_monitors(passages, registry, params["top_num"])
        RS.write_task_results(summary, task_id, "monitor_state", root)
        RS.write_task_results(top.select("monitor_id", "car_count"), task_id, "topn_monitor_car_count", root)
        stored_top = RS.read_task_results(spark, "topn_monitor_car_count", root).where(F.col("task_id") == task_id)
        RS.write_task_results(H.top_monitor_details(passages, stored_top),
                              task_id, "topn_monitor_detail_info", root)
    return RS.read_task_results(spark, "monitor_state", root).where(F.col("task_id") == task_id)


def speeding_top_job(spark: SparkSession, folder: str, task_id: int, root: str | None = None,
                     n: int = 5, k: int = 10) -> DataFrame:
    """The k fastest passages at each of the n monitors with most high-speed traffic."""
    params = TK.task_params(spark, folder, task_id)
    _require_valid(params)
    root = root or RS.results_root(spark)
    passages = _passages(spark, folder, params)
    top = S.top_speeding_monitors(S.speed_bands(passages), n)
    RS.write_task_results(S.fastest_passages(passages, top, k), task_id, "top10_speed_detail", root)
    return RS.read_task_results(spark, "top10_speed_detail", root).where(F.col("task_id") == task_id)


def area_cooccurrence_job(spark: SparkSession, folder: str, task_id: int, root: str | None = None,
                          area_a: str = AREA_A, area_b: str = AREA_B) -> DataFrame:
    """Cars seen in both areas in the task's range; also stores the default monitor-group cars."""
    params = TK.task_params(spark, folder, task_id)
    _require_valid(params)
    root = root or RS.results_root(spark)
    with _kept_passages(spark, folder, params) as passages:
        RS.write_task_results(CO.cars_in_both_areas(passages, area_a, area_b), task_id, "area_collision_car", root)
        RS.write_task_results(CO.cars_in_both_monitor_groups(passages), task_id, "monitor_group_collision_car", root)
    return RS.read_task_results(spark, "area_collision_car", root).where(F.col("task_id") == task_id)


def car_track_job(spark: SparkSession, folder: str, task_id: int, root: str | None = None) -> DataFrame:
    """Passages in the task's range of the plates the task lists."""
    params = TK.task_params(spark, folder, task_id)
    _require_valid(params)
    root = root or RS.results_root(spark)
    rows = W.car_passages_in_list(_passages(spark, folder, params), W.plates_frame(spark, params["cars"] or []))
    RS.write_task_results(rows, task_id, "car_track_passages", root)
    return RS.read_task_results(spark, "car_track_passages", root).where(F.col("task_id") == task_id)


def random_extract_job(spark: SparkSession, folder: str, task_id: int, root: str | None = None,
                       seed: int = 0) -> DataFrame:
    """Draw cars per hour in proportion to traffic; store the sample, their passages and tracks."""
    params = TK.task_params(spark, folder, task_id)
    _require_valid(params)
    root = root or RS.results_root(spark)
    with _kept_passages(spark, folder, params) as passages:
        RS.write_task_results(SA.stratified_car_sample(passages, params["extract_num"], seed),
                              task_id, "random_extract_car", root)
        sample = RS.read_task_results(spark, "random_extract_car", root).where(F.col("task_id") == task_id)
        details = SA.sampled_car_details(passages, sample)
        RS.write_task_results(details, task_id, "random_extract_car_detail_info", root)
        tracks = TJ.car_trajectories(passages.join(sample.select("car").distinct(), "car", "left_semi"))
        RS.write_task_results(tracks.select("date", "car", "track"), task_id, "car_track", root)
    return sample.select("task_id", "car", "date", "date_hour")


def area_top_roads_job(spark: SparkSession, folder: str, task_id: int, root: str | None = None, k: int = 3,
                       areas: DataFrame | None = None, show: bool = True) -> DataFrame:
    """The k busiest roads per named area for the task's range, with flow levels, shown on the console.

    ``areas`` is the area dimension from its own store (for instance ``sources.jdbc.read_areas``);
    it defaults to the ``area_info`` table of ``folder``.
    """
    params = TK.task_params(spark, folder, task_id)
    _require_valid(params)
    root = root or RS.results_root(spark)
    areas = areas if areas is not None else T.areas(spark, folder)
    top = RD.area_top_roads(RD.area_road_flow(_passages(spark, folder, params), areas), k)
    RS.write_task_results(top, task_id, "area_top3_road", root)
    stored = RS.read_task_results(spark, "area_top3_road", root).where(F.col("task_id") == task_id)
    if show:
        stored.orderBy("area_name", "rank").show(truncate=False)
    return stored


def route_conversion_job(spark: SparkSession, folder: str, task_id: int, root: str | None = None) -> DataFrame:
    """Conversion along the task's route: how much traffic of each prefix continues to the next monitor."""
    params = TK.task_params(spark, folder, task_id)
    if not params["road_flow"]:
        raise ValueError(f"task {task_id} has no roadFlow")
    _require_valid(params)
    root = root or RS.results_root(spark)
    counts = FU.route_prefix_counts(_passages(spark, folder, params), params["road_flow"])
    RS.write_task_results(FU.route_conversion(counts), task_id, "road_convert_rate", root)
    return RS.read_task_results(spark, "road_convert_rate", root).where(F.col("task_id") == task_id)


JOBS = {
    "monitor_state": checkpoint_health_job,
    "speed_topn": speeding_top_job,
    "area_collision": area_cooccurrence_job,
    "car_track": car_track_job,
    "random_extract": random_extract_job,
    "area_top3_road": area_top_roads_job,
    "road_convert_rate": route_conversion_job,
}


def run_task(spark: SparkSession, folder: str, task_id: int, root: str | None = None) -> DataFrame:
    """Run the job a task's type names; one row with the outcome and the job's result row count.

    An unknown task id raises.  An invalid task or unknown type is reported as rejected.
    """
    params = TK.task_params(spark, folder, task_id)
    job = JOBS.get(params["task_type"])
    outcome, rows = "rejected", 0
    if job is not None and params["is_valid"]:
        if params["task_type"] == "area_top3_road":
            result = job(spark, folder, task_id, root, show=False)
        else:
            result = job(spark, folder, task_id, root)
        outcome, rows = "finished", result.count()
    return spark.createDataFrame([(int(task_id), params["task_type"], outcome, int(rows))],
                                 "task_id bigint, task_type string, outcome string, result_rows bigint")


def health_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """The health summary of every valid monitor_state task, in one distributed plan.

    Passages are reduced to one row per (date, monitor, camera) first; each task's date range
    is expanded to its days and joined on the date, so the passages are read once for all
    tasks and never replicated per task.
    """
    tasks = (TK.parse_task_params(T.tasks(spark, folder))
             .where((F.col("task_type") == "monitor_state") & F.col("is_valid"))
             .select("task_id", "start_date", "end_date"))
    task_days = tasks.select("task_id", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    registry = H.distinct_registry(T.registry(spark, folder))
    daily = (P.valid_passages(T.raw_passages(spark, folder))
             .join(registry, ["monitor_id", "camera_id"], "left_semi")
             .select("date", "monitor_id", "camera_id").distinct())
    seen = daily.join(task_days, "date").select("task_id", "monitor_id", "camera_id").distinct()
    per_monitor = registry.groupBy("monitor_id").agg(F.count(F.lit(1)).alias("cams"))
    seen_per_monitor = (seen.groupBy("task_id", "monitor_id").agg(F.count(F.lit(1)).alias("seen"))
                        .join(per_monitor, "monitor_id"))
    normal = seen_per_monitor.groupBy("task_id").agg(
        F.sum("seen").cast("bigint").alias("normal_camera_count"),
        F.count_if(F.col("seen") == F.col("cams")).alias("normal_monitor_count"))
    totals = registry.agg(F.count(F.lit(1)).alias("cameras"), F.countDistinct("monitor_id").alias("monitors"))
    one = F.lit(1).alias("one")
    out = (tasks.join(normal, "task_id", "left").select("*", one)
           .join(F.broadcast(totals.select("*", one)), "one")
           .select("task_id", "start_date", "end_date",
                   F.coalesce("normal_monitor_count", F.lit(0)).cast("bigint").alias("normal_monitor_count"),
                   (F.col("monitors") - F.coalesce("normal_monitor_count", F.lit(0))).cast("bigint")
                   .alias("abnormal_monitor_count"),
                   F.coalesce("normal_camera_count", F.lit(0)).cast("bigint").alias("normal_camera_count"),
                   (F.col("cameras") - F.coalesce("normal_camera_count", F.lit(0))).cast("bigint")
                   .alias("abnormal_camera_count")))
    return out.withColumn("camera_health_share", F.col("normal_camera_count")
                          / (F.col("normal_camera_count") + F.col("abnormal_camera_count")))
