"""Column expressions used across operators.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Allowed values of the stored schema's enumerations, in declaration order.
CHEMISTRIES = ["LFP", "NMC", "LTO", "LMFP"]
BATTERY_STATUSES = ["active", "in_transit", "charging", "retired", "maintenance"]
RISK_LEVELS = ["low", "moderate", "high", "critical"]
STATION_STATUSES = ["operational", "degraded", "offline", "maintenance"]
FLEET_TYPES = ["2W", "3W", "LCV"]
VEHICLE_STATUSES = ["active", "inactive", "maintenance"]
OUTCOMES = [
    "success",
    "failed_inventory",
    "failed_station_offline",
    "failed_battery_health",
    "cancelled",
]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, digits: int = 0) -> Column:
    """Round half away from zero: ``sign(x) * floor(|x| * 10^d + 0.5 + 1e-7) / 10^d``.

    Values such as interpolated quartiles of 4-dp readings land exactly on a
    rounding tie in decimal, but a floating-point engine computes them a hair
    above or below it depending on its order of operations.  The 1e-7 nudge
    (in units of the last kept digit) resolves such ties away from zero, as
    their decimal value demands, whatever the engine; genuine values that
    close below a tie do not occur with inputs of a few decimals.  NULL and
    NaN pass through.
    """
    x = col(c).cast("double")
    m = float(10**digits)
    scaled = F.floor(F.abs(x) * F.lit(m) + F.lit(0.5 + 1e-7)).cast("double")
    out = F.signum(x) * scaled / F.lit(m)
    return F.when(F.isnan(x), x).otherwise(out)


def clip(c, lo, hi) -> Column:
    """Clip to ``[lo, hi]`` keeping NULL as NULL (``greatest`` alone would not)."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def safe_ratio(num, den) -> Column:
    """``num / den`` or NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def weekday_mon0(ts) -> Column:
    """Day of week with Monday 0 .. Sunday 6."""
    return F.weekday(col(ts))


def weekday_sun0(ts) -> Column:
    """Day of week with Sunday 0 .. Saturday 6 (SQL ``dow``)."""
    return F.dayofweek(col(ts)) - F.lit(1)


def is_peak_hour(hour) -> Column:
    """Morning (07-10) and evening (17-20) peaks, both inclusive."""
    h = col(hour)
    return h.between(7, 10) | h.between(17, 20)


def hour_peak_flag(hour) -> Column:
    """1 in peak hours, else 0."""
    return F.when(is_peak_hour(hour), 1).otherwise(0)


def soh_category(soh) -> Column:
    """SOH band: End-of-Life < 0.60 <= Degraded < 0.70 <= Fair < 0.80 <= Good < 0.90 <= Excellent."""
    s = col(soh)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= 0.9, "Excellent")
        .when(s >= 0.8, "Good")
        .when(s >= 0.7, "Fair")
        .when(s >= 0.6, "Degraded")
        .otherwise("End-of-Life")
    )


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; the ``asin`` argument is clamped to 1."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col(lon2)) - F.radians(col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def age_days(manufacturing_date, as_of_day) -> Column:
    """Whole days from the manufacturing date to the as-of date."""
    return F.datediff(F.lit(as_of_day), col(manufacturing_date))


def risk_level_from_points(points) -> Column:
    """Step-points label: critical >= 70, high >= 40, moderate >= 20, else low."""
    p = col(points)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p >= 70, "critical")
        .when(p >= 40, "high")
        .when(p >= 20, "moderate")
        .otherwise("low")
    )


def md5_id(*parts) -> Column:
    """Deterministic identifier from natural-key parts, so reruns agree."""
    return F.md5(F.concat_ws("|", *[col(p).cast("string") for p in parts]))
