"""Ready-made runs of the analyses over a folder of tables.

Each function takes ``(spark, folder)`` plus optional parameters and returns the result
DataFrame.  Dates default to the whole table.  Run one with e.g.::

    from roadwatch.plans import reports
    reports.monitor_health(spark, "/data/traffic").show()
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators import buckets as B
from roadwatch.operators import capture_rates as CR
from roadwatch.operators import cooccurrence as CO
from roadwatch.operators import detours as D
from roadwatch.operators import funnel as FU
from roadwatch.operators import health as H
from roadwatch.operators import limits as L
from roadwatch.operators import prepare as P
from roadwatch.operators import profiles as PR
from roadwatch.operators import roads as RD
from roadwatch.operators import sampling as SA
from roadwatch.operators import speed as S
from roadwatch.operators import traffic as TR
from roadwatch.operators import trajectories as TJ
from roadwatch.operators import trip_release as RL
from roadwatch.operators import watchlist as W
from roadwatch.session import run_folder
from roadwatch.sources import tables as T


def _valid(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return P.valid_passages(T.raw_passages(spark, folder), start_date, end_date)


def _valid_rows(spark: SparkSession, folder: str, columns: list[str], start_date=None, end_date=None) -> DataFrame:
    """Which car passed when, and ``columns``; copies of a passage stay."""
    return P.valid_rows(T.raw_passages(spark, folder), ["passage_id", "car", "action_time", *columns], start_date, end_date)


# Cleaning -----------------------------------------------------------------------------------

def normalize_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated passages with the validity flag."""
    return P.normalize_passages(T.raw_passages(spark, folder))


def quarantine_invalid_passages(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Passages that cannot be analysed, with the first rule each breaks, stored in a table of their own.

    The table is written anew for each run; the number of passages per reason is shown on the console.
    """
    path = f"{run_folder(spark, 'quarantine_invalid_passages')}/quarantined_passages"
    P.quarantine_invalid_passages(T.raw_passages(spark, folder)).write.parquet(path)
    stored = spark.read.parquet(path)
    if show:
        P.quarantine_counts(stored).orderBy("reason").show()
    return stored


def dedup_double_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Valid passages without the repeated captures of one car at one monitor within a second."""
    return P.dedup_double_captures(_valid(spark, folder))


# Health -------------------------------------------------------------------------------------

def monitor_summary(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return H.monitor_summary(_valid(spark, folder, start_date, end_date))


def registry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return H.registry_summary(T.registry(spark, folder))


def monitor_health(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return H.monitor_health(_valid(spark, folder, start_date, end_date), T.registry(spark, folder))


def missing_cameras(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return H.missing_cameras(_valid(spark, folder, start_date, end_date), T.registry(spark, folder))


def top_monitors(spark: SparkSession, folder: str, start_date=None, end_date=None, n: int = 10) -> DataFrame:
    return H.top_monitors(_valid(spark, folder, start_date, end_date), T.registry(spark, folder), n)


def top_monitor_details(spark: SparkSession, folder: str, start_date=None, end_date=None,
                        n: int = 10) -> DataFrame:
    passages = _valid(spark, folder, start_date, end_date)
    top = H.top_monitors(passages, T.registry(spark, folder), n)
    return H.top_monitor_details(passages, top)


def daily_camera_health(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return H.daily_camera_health(_valid(spark, folder, start_date, end_date), T.registry(spark, folder),
                                 start_date, end_date)


def monitor_area_changes(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return H.monitor_area_changes(_valid(spark, folder, start_date, end_date))


# Speed --------------------------------------------------------------------------------------

def speed_bands(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return S.speed_bands(_valid(spark, folder, start_date, end_date))


def top_speeding_monitors(spark: SparkSession, folder: str, start_date=None, end_date=None,
                          n: int = 5) -> DataFrame:
    return S.top_speeding_monitors(S.speed_bands(_valid(spark, folder, start_date, end_date)), n)


def monitor_speed_quantiles(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return S.monitor_speed_quantiles(_valid(spark, folder, start_date, end_date))


def repeat_speeders(spark: SparkSession, folder: str, start_date=None, end_date=None,
                    threshold: int = 120, min_count: int = 3) -> DataFrame:
    return S.repeat_speeders(_valid(spark, folder, start_date, end_date), threshold, min_count)


def road_speed_profile(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return S.road_speed_profile(_valid(spark, folder, start_date, end_date))


# Roads --------------------------------------------------------------------------------------

def area_road_flow(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return RD.area_road_flow(_valid(spark, folder, start_date, end_date), T.areas(spark, folder))


def area_road_flow_salted(spark: SparkSession, folder: str, start_date=None, end_date=None,
                          salts: int = 10) -> DataFrame:
    return RD.area_road_flow_salted(_valid(spark, folder, start_date, end_date), T.areas(spark, folder), salts)


def area_top_roads(spark: SparkSession, folder: str, start_date=None, end_date=None, k: int = 3) -> DataFrame:
    return RD.area_top_roads(area_road_flow(spark, folder, start_date, end_date), k)


def merge_monitor_counts(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Daily packed road flows of the range merged back into totals per area and road."""
    daily = RD.daily_packed_flow(_valid(spark, folder, start_date, end_date), T.areas(spark, folder))
    return RD.merge_monitor_counts(daily, ["area_name", "road_id"])


# Traffic ------------------------------------------------------------------------------------

def daily_monitor_traffic(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TR.daily_monitor_traffic(_valid(spark, folder, start_date, end_date))


def hourly_monitor_flow(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TR.hourly_monitor_flow(_valid(spark, folder, start_date, end_date), start_date, end_date)


def area_daily_flow(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TR.area_daily_flow(_valid(spark, folder, start_date, end_date), T.areas(spark, folder))


def plate_province_flow(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TR.plate_province_flow(_valid(spark, folder, start_date, end_date))


def car_presence_summary(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TR.car_presence_summary(_valid(spark, folder, start_date, end_date))


def most_frequent_cars(spark: SparkSession, folder: str, start_date=None, end_date=None, k: int = 20) -> DataFrame:
    return TR.most_frequent_cars(_valid(spark, folder, start_date, end_date), k)


def late_arrival_report(spark: SparkSession, folder: str, start_date=None, end_date=None,
                        late_after: int = 600) -> DataFrame:
    return TR.late_arrival_report(_valid(spark, folder, start_date, end_date), late_after)


def approx_distinct_cars_monitor_day(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TR.approx_distinct_cars_monitor_day(_valid(spark, folder, start_date, end_date))


# Sampling -----------------------------------------------------------------------------------

def hourly_distinct_cars(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return SA.hourly_distinct_cars(_valid(spark, folder, start_date, end_date))


def approx_hourly_distinct_cars(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return SA.approx_hourly_distinct_cars(_valid(spark, folder, start_date, end_date))


def sample_quotas(spark: SparkSession, folder: str, start_date=None, end_date=None, n: int = 50) -> DataFrame:
    return SA.sample_quotas(SA.hourly_distinct_cars(_valid(spark, folder, start_date, end_date)), n)


def sampled_car_details(spark: SparkSession, folder: str, start_date=None, end_date=None,
                        n: int = 3000, seed: int = 0) -> DataFrame:
    passages = _valid(spark, folder, start_date, end_date)
    return SA.sampled_car_details(passages, SA.stratified_car_sample(passages, n, seed))


# Trajectories -------------------------------------------------------------------------------

def car_trajectories(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TJ.car_trajectories(_valid(spark, folder, start_date, end_date))


def cohort_track_job(spark: SparkSession, folder: str, start_date=None, end_date=None,
                     monitor_id: str = "0001") -> DataFrame:
    """Routes of every car seen at ``monitor_id``, printed and returned."""
    return TJ.cohort_trajectories(_valid(spark, folder, start_date, end_date), monitor_id)


def passage_gaps(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return TJ.passage_gaps(_valid(spark, folder, start_date, end_date))


def monitor_transition_counts(spark: SparkSession, folder: str, start_date=None, end_date=None,
                              max_gap: int = 1800) -> DataFrame:
    return TJ.monitor_transition_counts(_valid(spark, folder, start_date, end_date), max_gap)


def frequent_monitor_triples(spark: SparkSession, folder: str, start_date=None, end_date=None,
                             k: int = 20, max_gap: int = 1800) -> DataFrame:
    return TJ.frequent_monitor_triples(_valid(spark, folder, start_date, end_date), k, max_gap)


def car_trip_segments(spark: SparkSession, folder: str, start_date=None, end_date=None,
                      max_gap: int = 1800) -> DataFrame:
    return TJ.car_trip_segments(_valid_rows(spark, folder, ["monitor_id"], start_date, end_date), max_gap)


def area_od_matrix(spark: SparkSession, folder: str, start_date=None, end_date=None,
                   max_gap: int = 1800) -> DataFrame:
    return TJ.area_od_matrix(_valid_rows(spark, folder, ["area_id"], start_date, end_date), max_gap)


def plate_clone_suspects(spark: SparkSession, folder: str, start_date=None, end_date=None,
                         min_gap: int = 60) -> DataFrame:
    return TJ.plate_clone_suspects(_valid(spark, folder, start_date, end_date), min_gap)


def camera_silence_periods(spark: SparkSession, folder: str, start_date=None, end_date=None,
                           min_silence: int = 21600) -> DataFrame:
    return TJ.camera_silence_periods(_valid(spark, folder, start_date, end_date), min_silence)


# Funnel -------------------------------------------------------------------------------------

DEFAULT_ROUTE = "0098,0089,0068,0098"


def route_prefix_counts(spark: SparkSession, folder: str, start_date=None, end_date=None,
                        route=DEFAULT_ROUTE) -> DataFrame:
    return FU.route_prefix_counts(_valid(spark, folder, start_date, end_date), route)


# Co-occurrence ------------------------------------------------------------------------------

def cars_in_both_monitor_groups(spark: SparkSession, folder: str, start_date=None, end_date=None,
                                group_1=None, group_2=None) -> DataFrame:
    return CO.cars_in_both_monitor_groups(_valid(spark, folder, start_date, end_date), group_1, group_2)


def busiest_car(passages: DataFrame) -> str | None:
    """The plate with most passages (ties by plate); one value brought to the Spark driver."""
    top = TR.most_frequent_cars(passages, 1).first()
    return top["car"] if top else None


def _stored_sightings(spark: SparkSession, folder: str, job: str, start_date=None, end_date=None) -> DataFrame:
    """Which car passed which monitor when, cleaned and stored once for jobs that read it several times."""
    path = f"{run_folder(spark, job)}/sightings"
    _valid(spark, folder, start_date, end_date).select("car", "monitor_id", "action_time").write.parquet(path)
    return spark.read.parquet(path)


def companion_cars(spark: SparkSession, folder: str, start_date=None, end_date=None, target: str | None = None,
                   window_seconds: int = 60, min_monitors: int = 3) -> DataFrame:
    """Companions of ``target``; without one, of the busiest plate in the range.

    The target's passages are stored by themselves, so that Spark knows how few they are and looks the others up in them.
    """
    path = f"{run_folder(spark, 'companion_cars')}/sightings"
    _valid_rows(spark, folder, ["monitor_id"], start_date, end_date).write.parquet(f"{path}/all")
    passages = spark.read.parquet(f"{path}/all")
    target = target if target is not None else busiest_car(passages.select("car", "passage_id").distinct())
    passages.where(F.col("car") == (target or "")).write.parquet(f"{path}/target")
    others = passages.where(F.col("car") != (target or ""))
    return CO.companions(spark.read.parquet(f"{path}/target"), others, window_seconds, min_monitors)


# Index and keys -----------------------------------------------------------------------------

def monitor_bucket_index(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return B.monitor_bucket_index(_valid_rows(spark, folder, ["monitor_id"], start_date, end_date))


def add_time_keys(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Reporting keys of every valid passage; ``as_of`` defaults to the last passage date."""
    passages = _valid(spark, folder)
    if as_of is None:
        as_of = passages.agg(F.max("date").alias("d")).first()["d"]
    return B.add_time_keys(passages, as_of)


# Watch-lists --------------------------------------------------------------------------------

def car_passages_in_list(spark: SparkSession, folder: str, start_date=None, end_date=None,
                         plates=None) -> DataFrame:
    """Passages of listed plates; without a list, the plates of the first valid car_track task."""
    passages = _valid(spark, folder, start_date, end_date)
    if plates is None:
        plates_df = task_plates(spark, folder)
    else:
        plates_df = W.plates_frame(spark, plates)
    return W.car_passages_in_list(passages, plates_df)


def task_plates(spark: SparkSession, folder: str) -> DataFrame:
    """Plates named by the valid car_track task with the smallest id, derived from the task table."""
    from roadwatch.plans import tasks as TK
    params = TK.parse_task_params(T.tasks(spark, folder))
    first = (params.where((F.col("task_type") == "car_track") & F.col("is_valid"))
             .orderBy("task_id").limit(1))
    return first.select(F.explode("cars").alias("car"))


def watchlist_history(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Passages of the plates listed at ``as_of``; it defaults to the latest received_at of the feed."""
    raw = T.raw_passages(spark, folder)
    if as_of is None:
        as_of = raw.agg(F.max("received_at").alias("t")).first()["t"]
    return W.watchlist_history(P.valid_passages(raw), T.watchlist(spark, folder), as_of)


# Task-driven jobs ---------------------------------------------------------------------------
# Without a task id, each job runs the valid task of its type with the smallest id.

def _task(spark, folder, task_type, task_id):
    from roadwatch.plans import tasks as TK
    return task_id if task_id is not None else TK.first_valid_task(spark, folder, task_type)


def parse_task_params(spark: SparkSession, folder: str) -> DataFrame:
    from roadwatch.plans import tasks as TK
    return TK.parse_task_params(T.tasks(spark, folder))


def checkpoint_health_job(spark: SparkSession, folder: str, task_id=None) -> DataFrame:
    from roadwatch.plans import jobs as J
    return J.checkpoint_health_job(spark, folder, _task(spark, folder, "monitor_state", task_id))


def speeding_top_job(spark: SparkSession, folder: str, task_id=None) -> DataFrame:
    from roadwatch.plans import jobs as J
    return J.speeding_top_job(spark, folder, _task(spark, folder, "speed_topn", task_id))


def area_cooccurrence_job(spark: SparkSession, folder: str, task_id=None) -> DataFrame:
    from roadwatch.plans import jobs as J
    return J.area_cooccurrence_job(spark, folder, _task(spark, folder, "area_collision", task_id))


def random_extract_job(spark: SparkSession, folder: str, task_id=None, seed: int = 0) -> DataFrame:
    from roadwatch.plans import jobs as J
    return J.random_extract_job(spark, folder, _task(spark, folder, "random_extract", task_id), seed=seed)


def area_top_roads_job(spark: SparkSession, folder: str, task_id=None) -> DataFrame:
    from roadwatch.plans import jobs as J
    return J.area_top_roads_job(spark, folder, _task(spark, folder, "area_top3_road", task_id))


def route_conversion_job(spark: SparkSession, folder: str, task_id=None) -> DataFrame:
    from roadwatch.plans import jobs as J
    return J.route_conversion_job(spark, folder, _task(spark, folder, "road_convert_rate", task_id))


def run_task(spark: SparkSession, folder: str, task_id=None) -> DataFrame:
    """Run one task: the given id, else the one in the setting ``roadwatch.task.id``, else the smallest."""
    from roadwatch.plans import jobs as J
    if task_id is None:
        task_id = spark.conf.get("roadwatch.task.id", None)
    if task_id is None:
        task_id = T.tasks(spark, folder).agg(F.min("task_id").alias("t")).first()["t"]
    return J.run_task(spark, folder, int(task_id))


def health_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    from roadwatch.plans import jobs as J
    return J.health_summary_history(spark, folder)


# Limits and camera quality -------------------------------------------------------------------

def speed_limit_compliance(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return L.speed_limit_compliance(_valid(spark, folder, start_date, end_date), T.speed_limits(spark, folder))


def section_speed_job(spark: SparkSession, folder: str, start_date=None, end_date=None, max_speed: float = 250.0,
                      root: str | None = None) -> DataFrame:
    """Section speeds above the limit, stored with the implausibly fast ones apart; a rerun replaces both tables."""
    root = root or run_folder(spark, "section_speed_job")
    sections = L.section_speeds(_valid(spark, folder, start_date, end_date), T.road_links(spark, folder),
                                T.speed_limits(spark, folder)).where("avg_speed IS NULL OR avg_speed > limit_kmh").persist()
    plausible = F.coalesce(F.col("avg_speed") <= float(max_speed), F.lit(False))
    sections.where(~plausible).write.mode("overwrite").parquet(f"{root}/implausible_sections")
    sections.where(plausible).write.mode("overwrite").parquet(f"{root}/speed_violations")
    sections.unpersist()
    return spark.read.parquet(f"{root}/speed_violations")


def camera_read_quality(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return H.camera_read_quality(P.in_range(P.normalize_passages(T.raw_passages(spark, folder)), start_date, end_date))


def monitor_capture_rates(spark: SparkSession, folder: str, start_date=None, end_date=None, max_gap: int = 1800) -> DataFrame:
    """Per monitor, the share of passing cars it captures, judged by its neighbours on the road."""
    single = P.dedup_double_captures(_valid(spark, folder), ["date"])
    return CR.monitor_capture_rates(P.in_range(single, start_date, end_date), T.road_links(spark, folder), max_gap)


def monitor_peak_hours(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    # Captures are compared across the range's first midnight, so the range is cut afterwards.
    passages = _valid(spark, folder)
    single = P.dedup_double_captures(passages, ["date"])
    return PR.monitor_peak_hours(P.in_range(single, start_date, end_date), start_date, end_date)


def monitor_hour_anomalies(spark: SparkSession, folder: str, start_date=None, end_date=None, k: float = 4.0) -> DataFrame:
    return PR.monitor_hour_anomalies(_valid(spark, folder, start_date, end_date), start_date, end_date, k)


# Publication --------------------------------------------------------------------------------

def open_trip_release(spark: SparkSession, folder: str, start_date=None, end_date=None, k: int = 10, root: str | None = None,
                      show: bool = True) -> DataFrame:
    """Trips in groups of at least ``k`` cars, stored in a table of their own; a rerun replaces it.

    How many trips are published and how many stay unpublished is shown on the console.
    """
    path = f"{root or run_folder(spark, 'open_trip_release')}/trip_release"
    # The trips name cars, so they are kept only while the release is written.
    trips = RL.trip_ends(_valid_rows(spark, folder, ["monitor_id", "area_id"], start_date, end_date)).persist()
    RL.trip_release(trips, k).write.mode("overwrite").parquet(path)
    release = spark.read.parquet(path)
    if show:
        published = release.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("published"))
        total = trips.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("total"))
        published.crossJoin(total).select("published", (F.col("total") - F.col("published")).alias("unpublished")).show()
    trips.unpersist()
    return release


# Road graph and profiles --------------------------------------------------------------------

def monitor_reachability(spark: SparkSession, folder: str, start_date=None, end_date=None, source: str = "0007",
                         min_transitions: int = 5) -> DataFrame:
    from roadwatch.operators import graph as G
    return G.monitor_reachability(_valid(spark, folder, start_date, end_date), source, min_transitions)


def monitor_flow_rank(spark: SparkSession, folder: str, start_date=None, end_date=None,
                      damping: float = 0.85) -> DataFrame:
    from roadwatch.operators import graph as G
    return G.monitor_flow_rank(_valid(spark, folder, start_date, end_date), damping)


def convoy_groups(spark: SparkSession, folder: str, start_date=None, end_date=None, window_seconds: int = 30,
                  min_monitors: int = 3) -> DataFrame:
    from roadwatch.operators import graph as G
    return G.convoy_groups(_stored_sightings(spark, folder, "convoy_groups", start_date, end_date), window_seconds, min_monitors)


def road_closure_detours(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """For each road link, the shortest way round if it closes, and the extra distance for the range's traffic."""
    transitions = TJ.monitor_transition_counts(_valid(spark, folder, start_date, end_date))
    return D.road_closure_detours(T.road_links(spark, folder), transitions)


def monitor_flow_forecast(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    return PR.monitor_flow_forecast(_valid(spark, folder, start_date, end_date))


def monitor_profile_clusters(spark: SparkSession, folder: str, start_date=None, end_date=None, k: int = 3) -> DataFrame:
    return PR.monitor_profile_clusters(_valid(spark, folder, start_date, end_date), k)
