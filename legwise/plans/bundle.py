"""The dashboard's JSON bundle: rules, summary and report sections.

Each section is a report whose size is bounded by its keys (24 hours, 168
weekday-hours, carriers, months, routes above a leg minimum, airports, days
of the period, ghost pairs); a section's rows are folded into one JSON array
with ``to_json(collect_list(struct(...)))``, which runs as an aggregation on
the executors. The bundle is one row per section plus its generation time.
"""

from __future__ import annotations

import dataclasses
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legwise.operators import reports
from legwise.plans.layers import Layers
from legwise.session import join_path


def sections(layers: Layers) -> dict[str, DataFrame]:
    fact = layers.fact()
    ahk = layers.airport_hour_kpi()
    return {
        "summary": reports.national_summary(fact),
        "hourly": reports.hourly_punctuality_weighted(ahk).orderBy("hour_brt"),
        "heatmap": reports.weekday_hour_heatmap(ahk).orderBy("weekday_no", "hour_brt"),
        "carriers": reports.carrier_cancellation_ranking(fact, layers.carrier_dim()).orderBy(F.col("records").desc(), "carrier_icao"),
        "monthly": reports.monthly_series(fact).orderBy("month"),
        "routes": reports.route_rollup(layers.route_month_kpi()).orderBy(F.col("index").desc_nulls_last(), "route", "carrier_icao"),
        "airports": reports.airport_summary(fact, layers.airport_dim()).orderBy("airport_icao"),
        "days": layers.days().orderBy("day"),
        "ghosts": reports.named_ghost_flights(layers.ghosts(), layers.carrier_dim()),
    }


def _section(name: str, df: DataFrame) -> DataFrame:
    cols = df.columns
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    return ordered.agg(
        F.lit(name).alias("section"),
        F.count(F.lit(1)).alias("rows"),
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("_i", *cols))), lambda s: s.dropFields("_i"))).alias("payload"),
    )


def report_bundle(spark: SparkSession, layers: Layers, path: str | None = None) -> DataFrame:
    """The bundle as one row per section. When ``path``, a new folder, is given, it
    is also written there as one JSON document: the generation time and each
    section under its name."""
    rules = json.dumps({k: v for k, v in dataclasses.asdict(layers.params).items()}, default=list)
    parts = [spark.createDataFrame([("rules", 1, rules)], "section string, rows bigint, payload string")]
    parts += [_section(n, df) for n, df in sections(layers).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("generated_at", F.current_timestamp())
    if path is not None:
        written = join_path(path, "sections")
        out.write.mode("errorifexists").parquet(written)
        out = spark.read.parquet(written)
        sorted_sections = F.array_sort(F.collect_list(F.struct("section", "payload")))
        entries = F.transform(sorted_sections, lambda s: F.concat(F.lit('"'), s["section"], F.lit('": '), s["payload"]))
        stamp = F.concat(F.lit('"generated_at": "'), F.date_format(F.max("generated_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit('"'))
        document = F.concat(F.lit("{"), F.array_join(F.concat(F.array(stamp), entries), ",\n"), F.lit("}"))
        out.agg(document.alias("value")).coalesce(1).write.mode("errorifexists").text(join_path(path, "document"))
    return out
