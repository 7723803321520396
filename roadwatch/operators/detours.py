"""Road closures: the shortest way round each link of the road network.

The search runs from the start of every link at once, in rounds of joins with the network.  A label
``(source, node, first, metres)`` says how far a node is from a source when the way begins with the link to
``first``.  The way round a link is the shortest one that begins with any other link, so two labels with
different first links are enough for each source and node.  A way never returns to its source.

A source stops searching beyond the longest of its links' ways round, once it has found one for each.
The labels are therefore about as many as the nodes in the surroundings of each source; only the
sources of links without a way round reach all that can be reached from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.session import checkpoint_root


def network_edges(links: DataFrame) -> DataFrame:
    """One edge for each pair of different monitors that a link of known length joins, as long as the shortest."""
    return (links.where("length_m > 0 AND from_monitor <> to_monitor").groupBy("from_monitor", "to_monitor")
            .agg(F.min("length_m").alias("length_m")))


def _ways_round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Each edge with ``detour_m``, the shortest way round among the labels, null if there is none."""
    around = labels.where("node <> first").groupBy(F.col("source").alias("from_monitor"), F.col("node").alias("to_monitor")).agg(
        F.min("metres").alias("detour_m"))
    return edges.join(around, ["from_monitor", "to_monitor"], "left")


def _one_link_further(labels: DataFrame, streets: DataFrame) -> DataFrame:
    """The labels after every fresh one has gone on to the neighbours of its node."""
    own = F.struct("node", "metres", F.lit(False).alias("fresh"))
    goes_on = F.col("fresh") & (F.col("reach").isNull() | (F.col("metres") < F.col("reach"))) & F.col("streets").isNotNull()
    further = F.transform(F.filter("streets", lambda s: s["next"] != F.col("source")), lambda s: F.struct(
        s["next"].alias("node"), (F.col("metres") + s["length_m"]).alias("metres"), F.lit(True).alias("fresh")))
    reached = labels.join(streets, "node", "left").select(
        "source", "first", "reach", F.explode(F.when(goes_on, F.concat(F.array(own), further)).otherwise(F.array(own))).alias("way"))
    # Among equally short ways the known one wins, so that it isn't followed again.
    shortest = reached.groupBy("source", F.col("way.node").alias("node"), "first").agg(
        F.min(F.struct("way.metres", "way.fresh")).alias("way"), F.max("reach").alias("reach"))
    nearest = Window.partitionBy("source", "node").orderBy("way.metres", "first")
    return (shortest.withColumn("place", F.row_number().over(nearest)).where("place <= 2")
            .select("source", "node", "first", "way.metres", "way.fresh", "reach"))


def closure_detours(links: DataFrame, steps_per_round: int = 4) -> DataFrame:
    """``(from_monitor, to_monitor, length_m, detour_m)`` for each edge of the network."""
    checkpoint_root(links.sparkSession)
    edges = network_edges(links).checkpoint()
    streets = edges.groupBy(F.col("from_monitor").alias("node")).agg(
        F.collect_list(F.struct(F.col("to_monitor").alias("next"), "length_m")).alias("streets")).checkpoint()
    labels = edges.select(F.col("from_monitor").alias("source"), F.col("to_monitor").alias("node"), F.col("to_monitor").alias("first"),
                          F.col("length_m").cast("bigint").alias("metres"), F.lit(True).alias("fresh"))
    while not labels.where("fresh").isEmpty():
        reach = _ways_round(edges, labels).groupBy(F.col("from_monitor").alias("source")).agg(
            F.when(F.count("detour_m") == F.count("*"), F.max("detour_m")).alias("reach"))
        labels = labels.join(reach, "source")
        for _ in range(steps_per_round):
            labels = _one_link_further(labels, streets)
        labels = labels.drop("reach").checkpoint()
    return _ways_round(edges, labels)


def road_closure_detours(links: DataFrame, transitions: DataFrame) -> DataFrame:
    """Each edge's way round, and how many kilometres more its observed traffic would drive.

    ``transitions`` counts the drives from one monitor directly to another.
    """
    driven = transitions.select("from_monitor", "to_monitor", "transitions")
    extra = F.col("transitions") * (F.col("detour_m") - F.col("length_m")) / 1000
    return (closure_detours(links).join(driven, ["from_monitor", "to_monitor"], "left")
            .withColumn("transitions", F.coalesce("transitions", F.lit(0)).cast("bigint")).withColumn("extra_km", extra.cast("double")))
