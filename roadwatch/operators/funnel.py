"""Route funnel: how often vehicles pass each prefix of a route consecutively, and conversion rates.

Each car's passages are ordered in time with all monitors kept (filtering to the route's
monitors first would make passages adjacent that were not).  Each passage looks back m-1
passages, and one conditional count per prefix adds up the occurrences, overlaps included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.prepare import VALID_CTE
from roadwatch.operators.sequences import with_previous


def parse_route(route) -> list[str]:
    """A route as a list of monitor ids, from a list or a comma-separated string."""
    items = route.split(",") if isinstance(route, str) else list(route)
    items = [str(i).strip() for i in items if str(i).strip()]
    if not items:
        raise ValueError("a route needs at least one monitor")
    return items


def route_prefix_counts(passages: DataFrame, route, lies_together: bool = False) -> DataFrame:
    """Per step i of the route: occurrences of its first i monitors as consecutive passages.

    An occurrence of r1..ri is counted at its last passage: a passage at ri whose i-1 previous
    passages are at r(i-1)..r1.  Looking back uses ``with_previous``, so a busy car is spread
    over its days; ``lies_together`` says that the passages are stored by car.
    """
    route = parse_route(route)
    m = len(route)
    rows = with_previous(passages, ["car"], ["monitor_id"], m - 1, lies_together=lies_together) if m > 1 else passages
    counts = []
    for i in range(1, m + 1):
        cond = F.col("monitor_id") == F.lit(route[i - 1])
        for back in range(1, i):
            cond = cond & (F.col(f"prev{back}_monitor_id") == F.lit(route[i - 1 - back]))
        counts.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}"))
    totals = rows.agg(*counts)
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(",".join(route[:i + 1])).alias("prefix"),
                               F.col(f"c{i + 1}").alias("matches")) for i in range(m)])
    return totals.select(F.explode(steps).alias("r")).select("r.step", "r.prefix", "r.matches")


def half_up_ratio(num: str, den: str) -> F.Column:
    """num / den rounded half up to two decimals, exactly, in integer arithmetic."""
    return F.expr(f"CAST((200 * CAST({num} AS BIGINT) + {den}) DIV (2 * CAST({den} AS BIGINT)) AS DOUBLE) / 100")


def route_conversion(counts: DataFrame) -> DataFrame:
    """Per step from 2: previous and current matches and their rate, skipping steps after a zero.

    ``counts`` has one row per route step, so the window over it is route-sized.
    """
    w = Window.orderBy("step")
    prev = F.lag("matches").over(w)
    with_prev = counts.withColumn("prev_matches", prev)
    kept = with_prev.where(F.col("prev_matches") > 0)
    return kept.select("step", "prefix", "prev_matches", "matches",
                       half_up_ratio("matches", "prev_matches").alias("rate"))


ROUTE_PREFIX_COUNTS_SQL = f"""
WITH {VALID_CTE},
s AS (SELECT monitor_id AS m0, {{leads}} FROM valid
      WINDOW w AS (PARTITION BY car ORDER BY action_time, passage_id))
SELECT * FROM ({{steps}}) t
"""


def route_prefix_counts_sql(route) -> str:
    """Reference SQL (DuckDB) of ``route_prefix_counts`` for one route, over the whole table."""
    route = parse_route(route)
    m = len(route)
    leads = ", ".join(f"lead(monitor_id, {i}) OVER w AS m{i}" for i in range(1, m)) or "NULL AS m_unused"
    steps = []
    for i in range(m):
        cond = " AND ".join(f"m{j} = '{route[j]}'" for j in range(i + 1))
        steps.append(f"SELECT CAST({i + 1} AS INTEGER) AS step, '{','.join(route[:i + 1])}' AS prefix, "
                     f"count(*) FILTER (WHERE {cond}) AS matches FROM s")
    return ROUTE_PREFIX_COUNTS_SQL.replace("{leads}", leads).replace("{steps}", " UNION ALL ".join(steps))
