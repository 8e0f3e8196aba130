"""Reports on the values of accepted metrics: growth of counters, quantiles of histograms, attributes that multiply series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.operators.points import POINT_KEY
from tollgate.plans.payload_jobs import accepted_points

PLACE = POINT_KEY[1:]
TIMES = ["start_time_unix_nano", "time_unix_nano"]


def counter_increase_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each monotonic counter grew per tenant and minute."""
    columns = [*PLACE, "series", "metric_name", "unit", "is_delta", "is_monotonic", *TIMES, "value"]
    return counter_increase(accepted_points(spark, tables_dir, columns, F.col("is_monotonic") & F.col("value").isNotNull()))


def counter_increase(points: DataFrame) -> DataFrame:
    """Increase per tenant, metric, unit and minute of points of monotonic sums.

    A delta point is its own increase.  Any other holds a total since its start time
    and grew by what it is above the total before it; a total that fell, or the first one, has
    grown from zero.  Of totals sent for one time the last sent counts.
    """
    names = ["tenant", "metric_name", "unit"]
    of = [*names, "series", *TIMES]
    delta = points.where("is_delta").select(*of, F.col("value").alias("increase"))
    totals = points.where("not is_delta").groupBy(*of).agg(F.max_by("value", F.struct(*POINT_KEY)).alias("value"))
    before = F.lag("value").over(Window.partitionBy("tenant", "series", TIMES[0]).orderBy(TIMES[1]))
    grown = F.when(F.col("value") >= before, F.col("value") - before).otherwise(F.col("value"))
    every = delta.unionByName(totals.select(*of, grown.alias("increase")))
    nanos = F.col(TIMES[1])
    minute = F.timestamp_seconds(F.floor((nanos - F.pmod(nanos, F.lit(60_000_000_000))) / F.lit(1_000_000_000)))
    return every.groupBy(*names, minute.alias("minute")).agg(F.count_distinct("series").alias("n_series"), F.sum("increase").alias("increase"))


def histogram_quantile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds of the median and the 95th and 99th percentile of each histogram per tenant."""
    columns = [*PLACE, "series", "metric_name", "unit", "kind", "is_delta", *TIMES, "buckets"]
    return quantile_bounds(accepted_points(spark, tables_dir, columns, F.col("kind").isin("histogram", "exponential_histogram")))


def quantile_bounds(points: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Lowest and highest value that each percentile can have, over all senders whatever their buckets.

    Delta points all count; of others only the latest of a series since one start
    time, which holds all before it.  Counts per edge are summed first, so the running sums
    see each edge once.
    """
    names = ["tenant", "metric_name", "unit", "kind"]
    latest = F.max_by("buckets", F.struct(TIMES[1], *POINT_KEY))
    totals = points.where("not is_delta").groupBy(*names, "series", TIMES[0]).agg(latest.alias("buckets"))
    held = points.where("is_delta").select(*names, "buckets").unionByName(totals.select(*names, "buckets")).select(*names, F.inline("buckets"))
    edges = held.select(*names, "n", F.expr("stack(2, 'low', low, 'high', high) as (side, edge)"))
    edges = edges.groupBy(*names, "side", "edge").agg(F.sum("n").alias("n"))
    side = Window.partitionBy(*names, "side")
    edges = edges.withColumns({"up_to": F.sum("n").over(side.orderBy("edge")), "total": F.sum("n").over(side)})

    def bound(percent: int, name: str) -> Column:
        reached = (F.col("side") == name) & (F.col("up_to") * 100 >= F.col("total") * percent)
        edge = F.min(F.when(reached, F.col("edge")))
        return F.when(F.abs(edge) != float("inf"), edge).alias(f"p{percent}_{name}")

    return edges.groupBy(*names).agg(F.max("total").alias("n_observations"), *(bound(p, name) for p in percents for name in ("low", "high")))


def cardinality_by_attribute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each metric and attribute, the series that would be left without it."""
    return series_without(accepted_points(spark, tables_dir, ["metric_name", "unit", "kind", "scope", "resource_attributes", "attributes"]))


def series_without(points: DataFrame) -> DataFrame:
    """Series per tenant and metric, and how many remain when one attribute is removed from all points.

    Each distinct series is taken once.  Without the attribute, series that had it
    fall together with each other, or with one that never had it.
    """
    metric = ["tenant", "metric_name"]

    def identity(resource: Column, point: Column) -> Column:
        return F.sha2(F.to_json(F.struct("unit", "kind", "scope", resource.alias("r"), point.alias("p"))), 256)

    resource, point = F.col("resource_attributes"), F.col("attributes")
    series = points.groupBy(*metric, identity(resource, point).alias("series")).agg(F.first(F.struct("unit", "kind", "scope", "resource_attributes", "attributes")).alias("s"))
    series = series.select(*metric, "series", "s.*")

    def keys_of(c: Column, place: str) -> Column:
        return F.transform(F.array_distinct(c["key"]), lambda key: F.struct(F.lit(place).alias("place"), key.alias("attribute")))

    keys = F.concat(keys_of(resource, "resource"), keys_of(point, "point"))
    each = series.select("*", F.explode(keys).alias("k")).select("*", "k.*")

    def rest(c: Column, place: str) -> Column:
        return F.filter(c, lambda a: (F.col("place") != place) | (a["key"] != F.col("attribute")))

    values = F.filter(F.when(F.col("place") == "resource", resource).otherwise(point), lambda a: a["key"] == F.col("attribute"))["value"]
    left = identity(rest(resource, "resource"), rest(point, "point"))
    each = each.select(*metric, "place", "attribute", left.alias("left"), values.alias("values"))
    per = [*metric, "place", "attribute"]
    n_values = each.select(*per, F.explode("values").alias("value")).groupBy(*per).agg(F.count_distinct("value").alias("n_values"))
    merged = each.groupBy(*per, "left").agg(F.count("*").alias("had"))
    merged = merged.join(series.select(*metric, F.col("series").alias("left"), F.lit(1).alias("there")), [*metric, "left"], "left")
    merged = merged.groupBy(*per).agg(F.sum("had").alias("had"), F.count("*").alias("remain"), F.count("there").alias("there"))
    total = series.groupBy(*metric).agg(F.count("*").alias("series"))
    found = merged.join(n_values, per).join(total, metric)
    return found.select(*per, "series", "n_values", (F.col("series") - F.col("had") + F.col("remain") - F.col("there")).alias("series_without"))
