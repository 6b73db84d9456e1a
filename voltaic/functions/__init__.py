"""Column expressions and time helpers shared by all operators."""

from voltaic.functions.asof import DEFAULT_AS_OF, AsOf
from voltaic.functions.exprs import (
    clip,
    haversine_km,
    is_peak_hour,
    round_half_away,
    soh_category,
    weekday_mon0,
    weekday_sun0,
)

__all__ = [
    "AsOf",
    "DEFAULT_AS_OF",
    "clip",
    "haversine_km",
    "is_peak_hour",
    "round_half_away",
    "soh_category",
    "weekday_mon0",
    "weekday_sun0",
]
