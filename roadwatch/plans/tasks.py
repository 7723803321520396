"""Analysis tasks: typed parameters parsed from each task's JSON text.

A task's ``task_param`` is a JSON object from key to an array of strings, of which only the
first element counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions import cleaning as C
from roadwatch.sources import tables as T

TASK_TYPES = ["monitor_state", "speed_topn", "area_collision", "car_track", "random_extract",
              "area_top3_road", "road_convert_rate"]
DEFAULT_EXTRACT_NUM = 50


def _first(params, key: str):
    return C.clean_text(F.try_element_at(F.try_element_at(params, F.lit(key)), F.lit(1)))


def _int(c):
    return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("int"))


def _list(c):
    items = F.transform(F.split(c, ",", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return F.filter(items, lambda x: x != "")


def parse_task_params(tasks: DataFrame) -> DataFrame:
    """One row per task with typed parameters, ``is_valid`` and the reason when it is not."""
    params = F.from_json(F.col("task_param"), "map<string,array<string>>")
    typed = tasks.select("task_id", "task_type", params.alias("p")).select(
        "task_id", "task_type",
        C.parse_date(_first(F.col("p"), "startDate")).alias("start_date"),
        C.parse_date(_first(F.col("p"), "endDate")).alias("end_date"),
        _int(_first(F.col("p"), "topNum")).alias("top_num"),
        F.when(F.col("p").isNotNull() & ~F.map_contains_key(F.col("p"), "extractNum"), F.lit(DEFAULT_EXTRACT_NUM))
        .otherwise(_int(_first(F.col("p"), "extractNum"))).alias("extract_num"),
        _list(_first(F.col("p"), "roadFlow")).alias("road_flow"),
        _list(_first(F.col("p"), "cars")).alias("cars"),
        F.col("p").isNull().alias("unparsable"))
    error = (F.when(F.col("unparsable"), "task_param missing or not valid JSON")
             .when(F.col("start_date").isNull(), "startDate missing or not a date")
             .when(F.col("end_date").isNull(), "endDate missing or not a date")
             .when(F.col("start_date") > F.col("end_date"), "startDate after endDate")
             .when((F.col("task_type") == "monitor_state") & ~F.coalesce(F.col("top_num") > 0, F.lit(False)),
                   "topNum missing or not a positive integer")
             .when((F.col("task_type") == "road_convert_rate") & ~F.coalesce(F.size("road_flow") > 0, F.lit(False)),
                   "roadFlow missing or empty")
             .when((F.col("task_type") == "random_extract") & ~F.coalesce(F.col("extract_num") > 0, F.lit(False)),
                   "extractNum not a positive integer"))
    return typed.select("task_id", "task_type", "start_date", "end_date", "top_num", "extract_num", "road_flow",
                        "cars", error.isNull().alias("is_valid"), error.alias("error"))


def task_params(spark: SparkSession, folder: str, task_id: int) -> Row:
    """The parsed parameters of one task, brought to the Spark driver; fails on an unknown task id."""
    rows = parse_task_params(T.tasks(spark, folder).where(F.col("task_id") == int(task_id))).collect()
    if not rows:
        raise KeyError(f"unknown task id {task_id}")
    return rows[0]


def first_valid_task(spark: SparkSession, folder: str, task_type: str) -> int:
    """The smallest id among valid tasks of ``task_type``."""
    row = (parse_task_params(T.tasks(spark, folder))
           .where((F.col("task_type") == task_type) & F.col("is_valid"))
           .agg(F.min("task_id").alias("t")).first())
    if row is None or row["t"] is None:
        raise LookupError(f"no valid {task_type} task")
    return int(row["t"])


PARSE_TASK_PARAMS_SQL = r"""
WITH p AS (
  SELECT task_id, task_type,
         CASE WHEN json_valid(task_param) THEN TRY_CAST(task_param::JSON AS MAP(VARCHAR, VARCHAR[])) END AS m
  FROM analysis_task),
f AS (
  SELECT task_id, task_type, m,
    nullif(regexp_replace(m['startDate'][1], '^\s+|\s+$', '', 'g'), '') AS s,
    nullif(regexp_replace(m['endDate'][1], '^\s+|\s+$', '', 'g'), '') AS e,
    nullif(regexp_replace(m['topNum'][1], '^\s+|\s+$', '', 'g'), '') AS tn,
    nullif(regexp_replace(m['extractNum'][1], '^\s+|\s+$', '', 'g'), '') AS en,
    nullif(regexp_replace(m['roadFlow'][1], '^\s+|\s+$', '', 'g'), '') AS rf,
    nullif(regexp_replace(m['cars'][1], '^\s+|\s+$', '', 'g'), '') AS cs
  FROM p),
t AS (
  SELECT task_id, task_type,
    CASE WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(e, '%Y-%m-%d') AS DATE) END AS end_date,
    CASE WHEN regexp_full_match(tn, '-?[0-9]+') THEN TRY_CAST(tn AS INTEGER) END AS top_num,
    CASE WHEN m IS NOT NULL AND NOT map_contains(m, 'extractNum') THEN 50
         WHEN regexp_full_match(en, '-?[0-9]+') THEN TRY_CAST(en AS INTEGER) END AS extract_num,
    CASE WHEN rf IS NOT NULL THEN list_filter(list_transform(string_split(rf, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END AS road_flow,
    CASE WHEN cs IS NOT NULL THEN list_filter(list_transform(string_split(cs, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END AS cars,
    m IS NULL AS unparsable
  FROM f)
SELECT task_id, task_type, start_date, end_date, top_num, extract_num, road_flow, cars,
       error IS NULL AS is_valid, error
FROM (SELECT *,
  CASE WHEN unparsable THEN 'task_param missing or not valid JSON'
       WHEN start_date IS NULL THEN 'startDate missing or not a date'
       WHEN end_date IS NULL THEN 'endDate missing or not a date'
       WHEN start_date > end_date THEN 'startDate after endDate'
       WHEN task_type = 'monitor_state' AND NOT coalesce(top_num > 0, false) THEN 'topNum missing or not a positive integer'
       WHEN task_type = 'road_convert_rate' AND NOT coalesce(len(road_flow) > 0, false) THEN 'roadFlow missing or empty'
       WHEN task_type = 'random_extract' AND NOT coalesce(extract_num > 0, false) THEN 'extractNum not a positive integer'
  END AS error FROM t) x
"""
