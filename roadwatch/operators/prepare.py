"""Cleaning raw passages: typing, de-duplication, validity, quarantine and double captures.

Every analysis starts from ``valid_passages``: the typed, de-duplicated rows whose date, monitor,
camera, plate and time are all known.  Copies of a passage share its ``passage_id`` and every
column, so filters on the typed columns can run before the de-duplicating shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions import cleaning as C
from roadwatch.operators.sequences import with_previous
from roadwatch.sources.tables import PASSAGE_TEXT_FIELDS

NORMALIZED_COLUMNS = ["passage_id", "date", "monitor_id", "camera_id", "car", "action_time",
                      "speed", "road_id", "area_id", "received_at"]

# Passage fields written to the per-task detail tables.
DETAIL_COLUMNS = ["passage_id", "date", "monitor_id", "camera_id", "car", "action_time",
                  "speed", "road_id"]


def typed_passages(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type and clean each raw row without removing any (copies stay).

    With ``keep_raw`` the untouched text fields are kept as ``raw_<name>`` columns.
    """
    raw_cols = [F.col(n).alias(f"raw_{n}") for n in PASSAGE_TEXT_FIELDS] if keep_raw else []
    # Trimmed in a step before, so that each text is trimmed once and not wherever an expression below names it.
    trimmed = raw.select("passage_id", "received_at", *raw_cols, *[C.trim_text(F.col(name)).alias(name) for name in PASSAGE_TEXT_FIELDS])
    text = {name: C.not_empty(F.col(name)) for name in PASSAGE_TEXT_FIELDS}
    raw_cols = [f"raw_{n}" for n in PASSAGE_TEXT_FIELDS] if keep_raw else []
    typed = trimmed.select(
        F.col("passage_id"),
        C.parse_date(text["date"]).alias("date"),
        C.pad_digits(text["monitor_id"], 4).alias("monitor_id"),
        C.pad_digits(text["camera_id"], 5).alias("camera_id"),
        C.known_plate(text["car"]).alias("car"),
        C.parse_action_time(text["action_time"]).alias("action_time"),
        C.parse_speed(text["speed"]).alias("speed"),
        text["road_id"].alias("road_id"),
        C.pad_digits(text["area_id"], 2).alias("area_id"),
        F.col("received_at"),
        *raw_cols,
    )
    return typed.withColumn("is_valid", is_valid_expr())


def is_valid_expr():
    return (F.col("date").isNotNull() & F.col("monitor_id").isNotNull()
            & F.col("camera_id").isNotNull() & F.col("car").isNotNull()
            & F.col("action_time").isNotNull())


def normalize_passages(raw: DataFrame) -> DataFrame:
    """One typed row per distinct passage_id, with the ``is_valid`` flag."""
    return typed_passages(raw.repartition("passage_id")).dropDuplicates(["passage_id"])


def in_range(df: DataFrame, start_date, end_date, date: str = "date") -> DataFrame:
    """Rows whose ``date`` lies in the inclusive range; ``None`` leaves that end open."""
    if start_date is not None:
        df = df.where(F.col(date) >= F.lit(_as_date(start_date)))
    if end_date is not None:
        df = df.where(F.col(date) <= F.lit(_as_date(end_date)))
    return df


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _readable_range(start_date, end_date):
    """A wider filter on the raw text that Parquet files can be skipped by.

    Dates as text sort like dates; those with white space in front sort before every digit.
    """
    in_range = F.lit(True)
    if start_date is not None:
        in_range &= F.col("date") >= F.lit(_as_date(start_date).isoformat())
    if end_date is not None:
        in_range &= F.col("date") < F.lit((_as_date(end_date) + dt.timedelta(days=1)).isoformat())
    return in_range | (F.col("date") < F.lit("0"))


def _rows_in_range(raw: DataFrame, start_date, end_date) -> DataFrame:
    """Raw rows whose date, once it is cleaned, lies in the inclusive range."""
    if start_date is None and end_date is None:
        return raw
    return in_range(raw.where(_readable_range(start_date, end_date)).withColumn("_day", C.parse_date(C.clean_text(F.col("date")))),
                    start_date, end_date, "_day").drop("_day")


def valid_rows(raw: DataFrame, columns: list[str], start_date=None, end_date=None) -> DataFrame:
    """The ``columns`` of ``valid_passages`` with the copies of each passage, for analyses that no copy changes.

    Without the de-duplication, rows are typed where they are read and only the columns in use are shuffled.
    """
    rows = _rows_in_range(raw, start_date, end_date)
    # A few small files would keep a few tasks busy with all of the typing.
    if rows.rdd.getNumPartitions() < rows.sparkSession.sparkContext.defaultParallelism:
        rows = rows.repartition("passage_id")
    # Passed through an array of one row, since Spark would otherwise type every row once for the filter and once more.
    typed = typed_passages(rows).select(F.inline(F.array(F.struct("is_valid", *columns))))
    return typed.where(F.col("is_valid")).drop("is_valid")


def valid_passages(raw: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Valid, de-duplicated passages whose ``date`` lies in the inclusive range.

    ``None`` leaves that end open.  The range filter runs on the raw rows before anything is
    shuffled (copies agree on every column, so filtering first is sound).  Raw rows are then
    hash-partitioned on ``passage_id``: the typing work spreads evenly over all tasks whatever
    the file layout, and the de-duplication needs no second shuffle because every copy of a
    passage already sits in the same partition.  Copies agree on validity, so filtering valid
    rows after the de-duplication keeps the same rows.
    """
    raw = _rows_in_range(raw, start_date, end_date)
    # De-duplicate first and filter on the aggregated flag: a filter below the projection would
    # make Spark evaluate every parsing expression twice, once for the filter and once for the row.
    typed = typed_passages(raw.repartition("passage_id")).dropDuplicates(["passage_id"])
    return typed.where(F.col("is_valid")).drop("is_valid")


QUARANTINE_REASONS = ["bad_date", "bad_monitor", "bad_camera", "no_car", "bad_time"]


def reason_expr():
    """The first failing validity check, in the fixed order of ``QUARANTINE_REASONS``."""
    return (F.when(F.col("date").isNull(), "bad_date")
            .when(F.col("monitor_id").isNull(), "bad_monitor")
            .when(F.col("camera_id").isNull(), "bad_camera")
            .when(F.col("car").isNull(), "no_car")
            .when(F.col("action_time").isNull(), "bad_time"))


def raw_line_expr():
    """The eight raw text fields joined by tabs, NULL written as empty text."""
    return F.concat_ws("\t", *[F.coalesce(F.col(f"raw_{n}"), F.lit("")) for n in PASSAGE_TEXT_FIELDS])


def quarantine_invalid_passages(raw: DataFrame) -> DataFrame:
    """Passages that cannot be analysed, with the first rule each one breaks."""
    typed = typed_passages(raw, keep_raw=True).where(~F.col("is_valid"))
    return (typed.dropDuplicates(["passage_id"])
            .select("passage_id", reason_expr().alias("reason"), raw_line_expr().alias("raw_line")))


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Number of quarantined passages per reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("passages"))


def dedup_double_captures(passages: DataFrame, more: list[str] = []) -> DataFrame:
    """Drop captures of the same car at the same monitor at most one second after the previous.

    Each passage is compared with the one just before it in its (car, monitor_id) order, so a
    burst one second apart collapses to its first passage.  ``more`` names further columns to keep.
    """
    prev = with_previous(passages, ["car", "monitor_id"], ["action_time"], 1, reach=1)
    gap = F.timestamp_diff("SECOND", F.col("prev1_action_time"), F.col("action_time"))
    return (prev.where(gap.isNull() | (gap > 1))
            .select("passage_id", "car", "monitor_id", "camera_id", "action_time", *more))


# Reference SQL (DuckDB) for the cleaning step, over the raw table ``monitor_flow_action``.
# ``TYPED_PASSAGES_SQL`` types every row; the queries below build on it as common table expressions.
TYPED_PASSAGES_SQL = r"""
SELECT passage_id,
  CASE WHEN regexp_full_match(t_date, '\d{4}-\d{2}-\d{2}')
       THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN regexp_full_match(t_monitor, '[0-9]{1,3}') THEN lpad(t_monitor, 4, '0') ELSE t_monitor END AS monitor_id,
  CASE WHEN regexp_full_match(t_camera, '[0-9]{1,4}') THEN lpad(t_camera, 5, '0') ELSE t_camera END AS camera_id,
  CASE WHEN t_car = '未识别' THEN NULL ELSE t_car END AS car,
  CASE WHEN regexp_full_match(t_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND TRY_CAST(substr(t_time, 12, 2) AS INTEGER) <= 47
        AND TRY_CAST(substr(t_time, 15, 2) AS INTEGER) <= 59
        AND TRY_CAST(substr(t_time, 18, 2) AS INTEGER) <= 59
       THEN CAST(CAST(try_strptime(substr(t_time, 1, 10), '%Y-%m-%d') AS DATE) AS TIMESTAMP)
            + to_seconds(TRY_CAST(substr(t_time, 12, 2) AS INTEGER) * 3600
                         + TRY_CAST(substr(t_time, 15, 2) AS INTEGER) * 60
                         + TRY_CAST(substr(t_time, 18, 2) AS INTEGER)) END AS action_time,
  CASE WHEN regexp_full_match(t_speed, '-?[0-9]+') THEN TRY_CAST(t_speed AS INTEGER) END AS speed,
  t_road AS road_id,
  CASE WHEN regexp_full_match(t_area, '[0-9]') THEN lpad(t_area, 2, '0') ELSE t_area END AS area_id,
  received_at,
  date AS raw_date, monitor_id AS raw_monitor_id, camera_id AS raw_camera_id, car AS raw_car,
  action_time AS raw_action_time, speed AS raw_speed, road_id AS raw_road_id, area_id AS raw_area_id
FROM (
  SELECT *,
    nullif(regexp_replace(date, '^\s+|\s+$', '', 'g'), '') AS t_date,
    nullif(regexp_replace(monitor_id, '^\s+|\s+$', '', 'g'), '') AS t_monitor,
    nullif(regexp_replace(camera_id, '^\s+|\s+$', '', 'g'), '') AS t_camera,
    nullif(regexp_replace(car, '^\s+|\s+$', '', 'g'), '') AS t_car,
    nullif(regexp_replace(action_time, '^\s+|\s+$', '', 'g'), '') AS t_time,
    nullif(regexp_replace(speed, '^\s+|\s+$', '', 'g'), '') AS t_speed,
    nullif(regexp_replace(road_id, '^\s+|\s+$', '', 'g'), '') AS t_road,
    nullif(regexp_replace(area_id, '^\s+|\s+$', '', 'g'), '') AS t_area
  FROM monitor_flow_action
)
"""

NORMALIZED_PASSAGES_SQL = f"""
SELECT passage_id, date, monitor_id, camera_id, car, action_time, speed, road_id, area_id, received_at,
       (date IS NOT NULL AND monitor_id IS NOT NULL AND camera_id IS NOT NULL
        AND car IS NOT NULL AND action_time IS NOT NULL) AS is_valid
FROM ({TYPED_PASSAGES_SQL}) typed
QUALIFY row_number() OVER (PARTITION BY passage_id) = 1
"""

# Common table expression ``valid``: the valid, de-duplicated passages.
VALID_CTE = f"valid AS (SELECT * EXCLUDE (is_valid) FROM ({NORMALIZED_PASSAGES_SQL}) n WHERE is_valid)"

QUARANTINE_INVALID_PASSAGES_SQL = f"""
SELECT passage_id,
  CASE WHEN date IS NULL THEN 'bad_date' WHEN monitor_id IS NULL THEN 'bad_monitor'
       WHEN camera_id IS NULL THEN 'bad_camera' WHEN car IS NULL THEN 'no_car'
       ELSE 'bad_time' END AS reason,
  concat_ws(chr(9), coalesce(raw_date, ''), coalesce(raw_monitor_id, ''), coalesce(raw_camera_id, ''),
            coalesce(raw_car, ''), coalesce(raw_action_time, ''), coalesce(raw_speed, ''),
            coalesce(raw_road_id, ''), coalesce(raw_area_id, '')) AS raw_line
FROM ({TYPED_PASSAGES_SQL}) typed
WHERE NOT (date IS NOT NULL AND monitor_id IS NOT NULL AND camera_id IS NOT NULL
           AND car IS NOT NULL AND action_time IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY passage_id) = 1
"""

DEDUP_DOUBLE_CAPTURES_SQL = f"""
WITH {VALID_CTE}
SELECT passage_id, car, monitor_id, camera_id, action_time FROM (
  SELECT *, lag(action_time) OVER (PARTITION BY car, monitor_id ORDER BY action_time, passage_id) AS prev
  FROM valid) s
WHERE prev IS NULL OR date_diff('second', prev, action_time) > 1
"""
