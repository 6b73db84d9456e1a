"""Follow-up of daily operations: earnings, transfers, outages, stockouts, billing and forecast quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.asof import AsOf
from voltaic.functions.exprs import round_half_away
from voltaic.operators.forecast import latest_forecasts
from voltaic.sources.tables import ORDER_COL


def _successes(swaps: DataFrame) -> DataFrame:
    return swaps.filter(F.col("outcome") == "success")


def _daily_demand(swaps: DataFrame) -> DataFrame:
    """Successful swaps per station and UTC date."""
    return _successes(swaps).groupBy("station_id", F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("demand"))


def cohort_revenue_by_chemistry(swaps: DataFrame, batteries: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Successful swaps and revenue of the last ``days`` per chemistry and manufacturing quarter of the pack handed out.

    Cohorts without swaps stay, with zeros.
    """
    a = AsOf.of(as_of)
    recent = _successes(swaps).filter(F.col("timestamp").between(F.lit(a.midnight(-days)), a.lit))
    per_pack = recent.groupBy(F.col("battery_out_id").alias("battery_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("revenue_inr", F.lit(0.0))).alias("r"))
    quarter = F.to_date(F.date_trunc("quarter", "manufacturing_date")).alias("manufacture_quarter")
    out = batteries.join(per_pack, "battery_id", "left").groupBy("chemistry_type", quarter).agg(
        F.count(F.lit(1)).alias("cohort_size"), F.coalesce(F.sum("n"), F.lit(0)).alias("total_swaps"),
        F.coalesce(F.sum("r"), F.lit(0.0)).alias("revenue_inr"))
    return out.withColumn("revenue_per_battery", F.col("revenue_inr") / F.col("cohort_size"))


def transfer_execution_rate(transfers: DataFrame) -> DataFrame:
    """Share of each status per plan run and priority, and the mean hours from recommendation to execution."""
    def share(status: str):
        return (F.count_if(F.col("status") == status) / F.count(F.lit(1))).alias(f"{status}_share")

    hours = (F.unix_micros("executed_at") - F.unix_micros("recommended_at")) / F.lit(3.6e9)
    return transfers.groupBy("recommended_at", "priority").agg(
        F.count(F.lit(1)).alias("transfers"), *map(share, ("completed", "cancelled", "pending", "in_progress")),
        F.avg(F.when(F.col("status") == "completed", hours)).alias("mean_hours_to_execution"))


def vehicle_activity_drift(vehicles: DataFrame, swaps: DataFrame, as_of=None) -> DataFrame:
    """Vehicles whose stored swap counters differ from the events; a missing counter reads as 0."""
    a = AsOf.of(as_of)
    seen = _successes(swaps).filter(F.col("timestamp") <= a.lit).groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("observed_swaps"))
    v = vehicles.select("vehicle_id", "total_swaps", "avg_daily_swaps", "created_at").join(seen, "vehicle_id", "left")
    v = v.withColumn("observed_swaps", F.coalesce("observed_swaps", F.lit(0)))
    age = F.coalesce(F.greatest(F.lit(1), F.datediff(a.lit_day, F.to_date("created_at"))), F.lit(1))
    v = v.withColumn("total_drift", F.col("observed_swaps") - F.coalesce("total_swaps", F.lit(0))).withColumn(
        "observed_daily", round_half_away(F.col("observed_swaps") / age, 2))
    v = v.withColumn("daily_drift", round_half_away(F.col("observed_daily") - F.coalesce("avg_daily_swaps", F.lit(0.0)), 2))
    return v.filter((F.col("total_drift") != 0) | (F.col("daily_drift") != 0)).select(
        "vehicle_id", "total_swaps", "observed_swaps", "total_drift", "avg_daily_swaps", "observed_daily", "daily_drift")


def station_outage_impact(stations: DataFrame, swaps: DataFrame, as_of=None) -> DataFrame:
    """Successful swaps missing in the week from each station's last outage, against the four weeks before.

    Each day of that week, up to the day before ``as_of``, is held against the mean of the same weekday.
    """
    a = AsOf.of(as_of)
    outage = F.when(F.col("last_outage_at") <= a.lit, F.to_date("last_outage_at"))
    s = stations.select("station_id", outage.alias("outage_date"))
    s = s.withColumn("days", F.greatest(F.lit(0), F.least(F.lit(7), F.datediff(a.lit_day, "outage_date"))))
    s = s.withColumn("days", F.when(F.col("outage_date").isNotNull(), F.col("days")))
    day = s.filter("days > 0").select("station_id", F.explode(F.expr("sequence(0, days - 1)")).alias("k"), "outage_date").select(
        "station_id", F.explode(F.array(*map(F.lit, (0, 7, 14, 21, 28)))).alias("back"), F.expr("date_add(outage_date, k)").alias("on"))
    day = day.select("station_id", "back", F.expr("date_sub(on, back)").alias("date"))
    sums = day.join(_daily_demand(swaps), ["station_id", "date"]).groupBy("station_id").agg(
        F.sum(F.when(F.col("back") == 0, F.col("demand"))).alias("seen"), F.sum(F.when(F.col("back") > 0, F.col("demand"))).alias("before"))
    known = F.col("outage_date").isNotNull()
    out = s.join(sums, "station_id", "left").select(
        "station_id", "outage_date", "days", F.when(known, F.coalesce("seen", F.lit(0))).alias("observed_swaps"),
        F.when(known, F.coalesce("before", F.lit(0)) / 4).alias("expected_swaps"))
    lost = F.greatest(F.lit(0.0), F.col("expected_swaps") - F.col("observed_swaps"))
    return out.withColumn("lost_swaps", F.when(known, lost))


def operator_statements(swaps: DataFrame, vehicles: DataFrame, as_of=None) -> DataFrame:
    """Vehicles served, swaps, energy and revenue per fleet operator and month of the year so far.

    Swaps of unknown vehicles stand under a null operator, so that no revenue is lost.
    """
    a = AsOf.of(as_of)
    year = _successes(swaps).filter(F.col("timestamp").between(F.lit(a.ts.replace(month=1, day=1, hour=0, minute=0, second=0, microsecond=0)), a.lit))
    month = F.to_date(F.date_trunc("month", "timestamp")).alias("month")
    served = year.groupBy("vehicle_id", month).agg(
        F.count(F.lit(1)).alias("n"), F.sum("energy_delivered_kwh").alias("e"), F.sum(F.coalesce("revenue_inr", F.lit(0.0))).alias("r"))
    return served.join(vehicles.select("vehicle_id", "operator_id"), "vehicle_id", "left").groupBy("operator_id", "month").agg(
        F.count("vehicle_id").alias("vehicles"), F.sum("n").alias("swaps"), F.sum("e").alias("energy_kwh"), F.sum("r").alias("revenue_inr"))


def network_slice(stations: DataFrame, daily: DataFrame, cities=("Varenpur", "Malvipet"), start=None, end=None, as_of=None) -> DataFrame:
    """Stations of the chosen cities (none chosen: all) and the network's days from ``start`` to ``end``."""
    a = AsOf.of(as_of)
    chosen = stations.filter(F.col("city").isin(*cities)) if cities else stations
    part = chosen.select(F.lit("station").alias("part"), F.col("station_id").alias("member"), "city",
                         F.lit(None).cast("bigint").alias("total_swaps"), F.lit(None).cast("bigint").alias("successful_swaps"))
    days = daily.filter(F.col("date").between(F.lit(start or a.date(-30)), F.lit(end or a.day)))
    return part.union(days.select(F.lit("day"), F.date_format("date", "yyyy-MM-dd"), F.lit(None).cast("string"), "total_swaps", "successful_swaps"))


def forecast_accuracy(forecasts: DataFrame, swaps: DataFrame, as_of=None) -> DataFrame:
    """Errors, bias and band coverage of stored forecasts per model version and days ahead.

    Only forecasts made by their day and due by ``as_of`` count, the latest per station, day and version.
    """
    a = AsOf.of(as_of)
    due = forecasts.filter((F.col("forecast_date") <= a.lit_day) & (F.to_date("created_at") <= F.col("forecast_date")))
    demand = _daily_demand(swaps).withColumnRenamed("date", "forecast_date")
    f = latest_forecasts(due).join(demand, ["station_id", "forecast_date"], "left")
    y, p = F.coalesce("demand", F.lit(0)), F.col("predicted_swaps")
    error = F.abs(y - p)
    return f.groupBy("model_version", F.datediff("forecast_date", F.to_date("created_at")).alias("days_ahead")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(error).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        (F.avg(error / F.greatest(y, F.lit(1))) * 100).alias("mape"), F.avg(p - y).alias("bias"),
        F.avg(F.coalesce(y.between(F.col("confidence_lower"), F.col("confidence_upper")), F.lit(False)).cast("double")).alias("coverage"))


def stockout_episodes(swaps: DataFrame, as_of=None) -> DataFrame:
    """Periods from the first swap refused for lack of packs to the station's next success.

    All refusals after the same number of successes are one episode, and the next success ends it.  Successes are
    counted within each day and the days before are added, so a busy station is spread over many tasks.
    """
    a = AsOf.of(as_of)
    refused, ok = F.col("outcome") == "failed_inventory", F.col("outcome") == "success"
    e = swaps.filter((refused | ok) & (F.col("timestamp") <= a.lit)).select(
        "station_id", "event_id", "timestamp", "vehicle_id", "outcome", F.to_date("timestamp").alias("day"))
    days = e.groupBy("station_id", "day").agg(F.count_if(ok).alias("n"))
    before = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("station_id", "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = Window.partitionBy("station_id", "day").orderBy("timestamp", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("within", F.coalesce(F.count_if(ok).over(own), F.lit(0))).join(days, ["station_id", "day"])
    first = F.min(F.when(refused, F.struct("timestamp", "event_id")))
    return e.groupBy("station_id", (F.col("earlier") + F.col("within")).alias("after")).agg(
        first.alias("first"), F.max(F.when(ok, F.col("timestamp"))).alias("ended_at"), F.count_if(refused).alias("refused_swaps"),
        F.count_distinct(F.when(refused, F.col("vehicle_id"))).alias("vehicles")).filter("refused_swaps > 0").select(
        "station_id", F.col("first.event_id").alias("first_event_id"), F.col("first.timestamp").alias("started_at"), "ended_at",
        "refused_swaps", "vehicles")


def _handouts(swaps: DataFrame, as_of, *more: str) -> DataFrame:
    """Every handout of a pack, with the next event that names the pack as ``after``; ``more`` names further event columns."""
    a = AsOf.of(as_of)
    event = ["event_id", "timestamp", "vehicle_id", *more]
    e = _successes(swaps).filter(F.col("timestamp") <= a.lit)
    roles = F.explode(F.array(
        F.struct(F.col("battery_out_id").alias("battery_id"), F.lit(True).alias("handed_out")),
        F.struct(F.col("battery_in_id").alias("battery_id"), F.lit(False).alias("handed_out"))))
    named = e.select(*event, roles.alias("r")).select(*event, "r.battery_id", "r.handed_out").filter("battery_id is not null or handed_out")
    unknown = F.when(F.col("battery_id").isNull(), F.col("event_id"))  # packs without an id are all different
    after = F.lead(F.struct(*event, "handed_out")).over(Window.partitionBy("battery_id", unknown).orderBy("timestamp", "event_id"))
    return named.withColumn("after", after).filter("handed_out")


def battery_trips(swaps: DataFrame, as_of=None) -> DataFrame:
    """Every handout of a pack with the event that took it back, if that was the next to name the pack.

    A pack handed out again without a return in between is an ``unrecorded_return``; one never named again is ``open``.
    """
    taken_back = ~F.col("after.handed_out")
    return _handouts(swaps, as_of).select(
        "event_id", "battery_id", "vehicle_id", F.col("timestamp").alias("taken_at"),
        F.when(F.col("after").isNull(), "open").when(taken_back, "returned").otherwise("unrecorded_return").alias("status"),
        F.when(taken_back, F.col("after.event_id")).alias("return_event_id"),
        F.when(taken_back, F.col("after.timestamp")).alias("returned_at"),
        F.when(taken_back, F.col("after.vehicle_id")).alias("returned_by"))


def station_pair_traffic(swaps: DataFrame, as_of=None) -> DataFrame:
    """Packs handed out at one station and returned at another, per ordered pair, with the net drain of the first."""
    trips = _handouts(swaps, as_of, "station_id").filter(~F.col("after.handed_out")).select(
        F.col("station_id").alias("from_station_id"), F.col("after.station_id").alias("to_station_id"), "battery_id")
    pairs = trips.filter("from_station_id != to_station_id").groupBy("from_station_id", "to_station_id", "battery_id").agg(
        F.count(F.lit(1)).alias("n")).groupBy("from_station_id", "to_station_id").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("packs"))
    # each pair counts for itself and against its opposite
    both = pairs.select("*", F.explode(F.array(F.lit(1), F.lit(-1))).alias("_sign"))
    forth = F.col("_sign") == 1
    ends = [F.when(forth, F.col(a)).otherwise(F.col(b)).alias(a) for a, b in (
        ("from_station_id", "to_station_id"), ("to_station_id", "from_station_id"))]
    net = both.select(*ends, F.when(forth, F.col("trips")).alias("trips"), F.when(forth, F.col("packs")).alias("packs"),
                      (F.col("trips") * F.col("_sign")).alias("net"))
    return net.groupBy("from_station_id", "to_station_id").agg(
        F.max("trips").alias("trips"), F.max("packs").alias("packs"), F.sum("net").alias("net_trips")).filter("trips is not null")


REFUSALS = ["failed_inventory", "failed_station_offline", "failed_battery_health"]


def refused_swap_followup(swaps: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Per station and reason, refused swaps whose vehicle was served within ``hours`` there, elsewhere, or not at all."""
    a = AsOf.of(as_of)
    later = Window.partitionBy("vehicle_id").orderBy(F.desc("timestamp"), F.desc("event_id")).rowsBetween(Window.unboundedPreceding, -1)
    served = F.when(F.col("outcome") == "success", F.struct("timestamp", "station_id"))
    e = swaps.withColumn("_next", F.last(served, ignorenulls=True).over(later))
    day = F.expr(f"INTERVAL {hours} HOURS")
    refused = e.filter(F.col("outcome").isin(REFUSALS) & (F.col("timestamp") <= a.lit - day))
    in_time = F.coalesce(F.col("_next.timestamp") <= F.col("timestamp") + day, F.lit(False))
    here = F.col("_next.station_id") == F.col("station_id")
    return refused.groupBy("station_id", "outcome").agg(
        F.count(F.lit(1)).alias("refused"), F.count_if(in_time & here).alias("served_here"),
        F.count_if(in_time & ~here).alias("served_elsewhere"), F.count_if(~in_time).alias("lost"))


def restated_station_days(valid_events: DataFrame, closed_at: str = "2025-12-01 00:00:00", as_of=None) -> DataFrame:
    """Station-days before ``closed_at`` whose figures differ between what was known then and what is known at ``as_of``.

    ``valid_events`` hold every version of an event with its input order; the latest to arrive by a time is what was known.
    """
    closed, now = AsOf.of(closed_at).lit, AsOf.of(as_of).lit
    order = F.struct(-F.unix_micros("created_at"), F.col(ORDER_COL))
    version = F.struct("station_id", "timestamp", "outcome", "revenue_inr")
    known = valid_events.filter(F.col("created_at") <= now).groupBy("event_id").agg(
        F.min_by(F.when(F.col("created_at") <= closed, version), F.when(F.col("created_at") <= closed, order)).alias("old"),
        F.min_by(version, order).alias("new"))
    sides = known.select(F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("e")) for s in ("old", "new")])).alias("x"))
    rows = sides.select("x.side", "x.e.*").filter(F.col("timestamp") < closed)
    revenue = F.coalesce(F.nanvl("revenue_inr", F.lit(0.0)), F.lit(0.0))
    found = rows.groupBy("station_id", F.to_date("timestamp").alias("swap_date")).agg(*[
        figure.alias(f"{side}_{name}") for side in ("old", "new") for own in [F.col("side") == side] for name, figure in (
            ("attempts", F.count_if(own)), ("successes", F.count_if(own & (F.col("outcome") == "success"))),
            ("revenue", round_half_away(F.sum(F.when(own, revenue).otherwise(0.0)), 2)))])
    figures = ("attempts", "successes", "revenue")
    differs = reduce(Column.__or__, [F.col(f"old_{c}") != F.col(f"new_{c}") for c in figures])
    return found.filter(differs).select("station_id", "swap_date", *[f"{side}_{c}" for c in figures for side in ("old", "new")])
