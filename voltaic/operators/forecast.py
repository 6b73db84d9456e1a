"""Per-station daily demand forecasting.

The series, the 30 model features and the backtest folds are Spark windows
over one station's days (a station has at most ``days`` rows, so every window
partition is bounded).  Only model fitting leaves the JVM: one Arrow hop with
the rows partitioned by station, where a small NumPy booster is trained on each
expanding fold and on all rows, and predicts the horizon.  Stations are
independent, so fitting parallelises across tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions.asof import AsOf
from voltaic.functions.exprs import round_half_away, weekday_mon0
from voltaic.functions.parallel import spread_by
from voltaic.functions.shipping import ship_by_value
from voltaic.session import reliable_checkpoint
from voltaic.operators import booster as _booster_module
from voltaic.operators.booster import Booster, BoosterParams

CALENDAR = [
    "day_of_week", "day_of_month", "month", "quarter", "week_of_year", "is_weekend", "is_month_start",
    "is_month_end", "near_holiday", "dow_sin", "dow_cos", "month_sin", "month_cos", "seasonal_index",
]
LAGS = [1, 7, 14, 21, 28]
ROLLS = [7, 14, 30]
LAG_ROLLING = [f"lag_{k}" for k in LAGS] + [
    f"roll_{s}_{w}" for w in ROLLS for s in ("mean", "std", "max")
]
EWM = ["ewm_7", "ewm_30"]
FEATURES = CALENDAR + LAG_ROLLING + EWM
WARMUP = 30
MIN_HISTORY_DAYS = 66
MODEL_VERSION = "voltaic_gbt_1"


def demand_series(swaps: DataFrame, stations: DataFrame, as_of=None, days: int = 365) -> DataFrame:
    """Gap-free daily successes per station over UTC dates D-days..D-1, from its first success on."""
    a = AsOf.of(as_of)
    first_day, last_day = a.date(-days), a.date(-1)
    ts = F.col("timestamp")
    ev = swaps.filter(
        (F.col("outcome") == "success") & (ts >= F.lit(a.midnight(-days))) & (ts < F.lit(a.midnight(0)))
    ).join(stations.select("station_id"), "station_id", "left_semi")
    daily = ev.groupBy("station_id", F.to_date(ts).alias("date")).agg(F.count(F.lit(1)).alias("daily_swaps"))
    daily = daily.filter(F.col("date").between(F.lit(first_day), F.lit(last_day)))
    starts = daily.groupBy("station_id").agg(F.min("date").alias("_first"))
    grid = starts.select("station_id", F.explode(F.sequence("_first", F.lit(last_day))).alias("date"))
    return grid.join(daily, ["station_id", "date"], "left").select(
        "station_id", "date", F.coalesce("daily_swaps", F.lit(0)).cast("bigint").alias("daily_swaps")
    )


def calendar_columns(date_col: str = "date") -> dict:
    d = F.col(date_col)
    dow = weekday_mon0(d)
    month = F.month(d)
    two_pi = 2 * math.pi
    return {
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(d),
        "month": month,
        "quarter": F.quarter(d),
        "week_of_year": F.weekofyear(d),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
        "is_month_start": F.when(F.dayofmonth(d) == 1, 1).otherwise(0),
        "is_month_end": F.when(d == F.last_day(d), 1).otherwise(0),
        "near_holiday": F.when(month.isin(1, 8, 10, 11), 1).otherwise(0),
        "dow_sin": F.sin(F.lit(two_pi) * dow / 7),
        "dow_cos": F.cos(F.lit(two_pi) * dow / 7),
        "month_sin": F.sin(F.lit(two_pi) * month / 12),
        "month_cos": F.cos(F.lit(two_pi) * month / 12),
        "seasonal_index": F.lit(1.0) + F.lit(0.2) * F.sin(F.lit(math.pi) * (month - 1) / 6),
    }


def calendar_features(series: DataFrame) -> DataFrame:
    """Fourteen calendar features per station-day."""
    return series.select("station_id", "date", *[c.alias(n) for n, c in calendar_columns().items()])


def _by_station():
    return Window.partitionBy("station_id").orderBy("date")


def lag_rolling_columns(y: str = "daily_swaps") -> dict:
    w = _by_station()
    cols = {f"lag_{k}": F.lag(y, k).over(w) for k in LAGS}
    for n in ROLLS:
        frame = w.rowsBetween(-n, -1)
        cols[f"roll_mean_{n}"] = F.avg(y).over(frame)
        cols[f"roll_std_{n}"] = F.stddev_samp(y).over(frame)
        cols[f"roll_max_{n}"] = F.max(y).over(frame)
    return cols


EWM_BLOCK = 512


def with_ewm(series: DataFrame, y: str = "daily_swaps") -> DataFrame:
    """Add ``ewm_7`` and ``ewm_30``, adjusted exponentially weighted means of all earlier rows of the station.

    The mean is ``sum r^i y[t-1-i] / sum r^i``.  Rows are summed in blocks of a fixed length, scaled by powers of
    ``r`` within the block, so the powers stay in range however long the series is.  The total of the block before
    is carried on; what lies further back weighs less than the last digit of a double.
    """
    w = _by_station()
    out = series.withColumn("_t", F.row_number().over(w) - 1).withColumn("_block", F.floor(F.col("_t") / EWM_BLOCK))
    at = (F.col("_t") % EWM_BLOCK).cast("double")
    within = Window.partitionBy("station_id", "_block").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    spans = {span: 1.0 - 2.0 / (span + 1) for span in (7, 30)}
    out = out.withColumns({f"_sum_{n}": F.pow(F.lit(r), at) * F.sum(F.col(y).cast("double") * F.pow(F.lit(1 / r), at)).over(within)
                           for n, r in spans.items()})
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for n, r in spans.items():
        carried = F.last(F.when(at == EWM_BLOCK - 1, F.col(f"_sum_{n}")), ignorenulls=True).over(earlier)
        total = F.lag(f"_sum_{n}").over(w) + F.when(at > 0, F.pow(F.lit(r), at) * F.coalesce(carried, F.lit(0.0))).otherwise(0.0)
        cols[f"ewm_{n}"] = F.when(F.col("_t") > 0, total * (1 - r) / (1 - F.pow(F.lit(r), F.col("_t"))))
    return out.withColumns(cols).drop("_t", "_block", *[f"_sum_{n}" for n in spans])


def ewm_features(series: DataFrame) -> DataFrame:
    """Exponentially weighted means (spans 7 and 30) of earlier demand, every row kept."""
    return with_ewm(series).select("station_id", "date", "ewm_7", "ewm_30")


def feature_rows(series: DataFrame, y: str = "daily_swaps", keep: tuple = (), warmup: int = WARMUP) -> DataFrame:
    """All 30 model features per station-day, the first ``warmup`` rows of each station dropped.

    One pass: the lag, rolling and EWM windows share the station partitioning,
    so Spark plans a single exchange for them.
    """
    w = _by_station()
    cols = {**calendar_columns(), **lag_rolling_columns(y), "_idx": F.row_number().over(w)}
    out = with_ewm(series, y).select("station_id", "date", y, *keep, *[c.alias(n) for n, c in cols.items()], "ewm_7", "ewm_30")
    return out.filter(F.col("_idx") > warmup).drop("_idx")


def lag_rolling_features(series: DataFrame) -> DataFrame:
    """Lags 1..28 and trailing mean, deviation and max of the previous 7, 14, 30 rows (full frames only)."""
    w = _by_station()
    cols = {**lag_rolling_columns(), "_idx": F.row_number().over(w)}
    out = series.select("station_id", "date", *[c.alias(n) for n, c in cols.items()])
    return out.filter(F.col("_idx") > WARMUP).select("station_id", "date", *LAG_ROLLING)


def time_series_folds(features: DataFrame, k: int = 5) -> DataFrame:
    """Expanding folds per station: with s = n div (k+1), fold j tests rows n-(k-j)s .. +s-1, trains on earlier rows."""
    w = _by_station()
    idx = features.select(
        "station_id", "date",
        (F.row_number().over(w) - 1).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("station_id")).alias("_n"),
    ).withColumn("_s", F.floor(F.col("_n") / (k + 1)))
    folds = idx.filter(F.col("_s") > 0).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_s")
    role = F.when(F.col("_i") < start, "train").when(F.col("_i") < start + F.col("_s"), "test")
    return folds.withColumn("role", role).filter(F.col("role").isNotNull()).select(
        "station_id", F.col("fold").cast("int").alias("fold"), "date", "role"
    )


def _metrics(y, p):
    err = np.abs(y - p)
    return err.mean(), math.sqrt(np.mean((y - p) ** 2)), 100.0 * np.mean(err / np.maximum(y, 1.0))


def lag7_backtest(features: DataFrame, k: int = 5) -> DataFrame:
    """Backtest metrics with ``lag_7`` as the prediction, entirely as Spark aggregates.

    The baseline a learned model must not exceed in mean MAE.
    """
    folds = time_series_folds(features, k).filter(F.col("role") == "test")
    t = folds.join(features.select("station_id", "date", "daily_swaps", "lag_7"), ["station_id", "date"])
    e = F.col("daily_swaps") - F.col("lag_7")
    per_fold = t.groupBy("station_id", "fold").agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.abs(e) / F.greatest(F.col("daily_swaps"), F.lit(1))) * 100).alias("mape"),
    )
    return per_fold.groupBy("station_id").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        round_half_away(F.avg("mae"), 3).alias("mae"),
        round_half_away(F.avg("rmse"), 3).alias("rmse"),
        round_half_away(F.avg("mape"), 3).alias("mape"),
    )


FORECAST_SCHEMA = (
    "station_id string, date date, predicted_swaps double, confidence_lower double, confidence_upper double, "
    "mae double, rmse double, mape double"
)


def _rounded(v, digits: int):
    """Half away from zero, as ``round_half_away``."""
    return np.sign(v) * np.floor(np.abs(v) * 10**digits + 0.5 + 1e-7) / 10**digits


def _xy(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows[FEATURES].to_numpy(dtype=float), rows["daily_swaps"].to_numpy(dtype=float)


def _fit_folds(stations: list, params: BoosterParams, k: int, final: bool = True) -> tuple[Booster, np.ndarray, pd.DataFrame]:
    """Models of the ``k`` expanding folds and, as the last one, of all rows, for each station's features and demand.

    All are grown together.  Also returns the number of each station's last model and its folds' mean metrics, null
    where there are too few rows for a fold.  Without ``final`` only the folds have models.
    """
    parts, tests = [], []
    last = np.zeros(len(stations), dtype=np.int64)
    for i, (x, y) in enumerate(stations):
        n = len(y)
        s = n // (k + 1)
        starts = [start for start in range(n - k * s, n, s) if start > 0] if s else []
        tests += [(i, len(parts) + fold, x[start:start + s], y[start:start + s]) for fold, start in enumerate(starts)]
        sizes = [*starts, n] if final or not starts else starts  # every model is trained on the rows before its own
        parts += [(x[:size], y[:size]) for size in sizes]
        last[i] = len(parts) - 1
    models = Booster(params).fit(np.concatenate([x for x, _ in parts]), np.concatenate([y for _, y in parts]),
                                 np.repeat(np.arange(len(parts)), [len(y) for _, y in parts]))
    metrics = np.full((len(stations), 3), np.nan)
    if tests:
        owner, model, x, y = zip(*tests)
        sizes = [len(own) for own in y]
        p = np.split(models.predict(np.concatenate(x), np.repeat(model, sizes)), np.cumsum(sizes)[:-1])
        found = np.array([_metrics(*pair) for pair in zip(y, p)])
        for i in set(owner):
            metrics[i] = _rounded(np.mean(found[np.equal(owner, i)], axis=0), 3)
    return models, last, pd.DataFrame(metrics, columns=["mae", "rmse", "mape"])


def _band(rows: pd.DataFrame, models: Booster, deviation, model: np.ndarray | None = None) -> pd.DataFrame:
    """Forecast of each of ``rows`` by its ``model``, with its band."""
    p = np.maximum(models.predict(rows[FEATURES].to_numpy(dtype=float), model), 0.0)
    return pd.DataFrame({
        "station_id": rows["station_id"].to_numpy(), "date": rows["date"].to_numpy(), "predicted_swaps": _rounded(p, 1),
        "confidence_lower": _rounded(np.maximum(0.0, p - 1.645 * deviation), 1),
        "confidence_upper": _rounded(p + 1.645 * deviation, 1)})


def _deviation(y: np.ndarray) -> float:
    return float(np.std(y, ddof=1)) if len(y) > 1 else 0.0


STATIONS_AT_ONCE = 6


def _whole_stations(frames):
    """The rows of ``frames``, which come station by station, as lists of a few stations' whole rows."""
    whole, rest = [], None
    for frame in frames:
        if frame.empty:
            continue
        rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        *ended, rest = [own for _, own in rest.groupby("station_id", sort=False, dropna=False)]  # the last may go on
        whole += ended
        while len(whole) >= STATIONS_AT_ONCE:
            yield whole[:STATIONS_AT_ONCE]
            del whole[:STATIONS_AT_ONCE]
    if rest is not None:
        yield [*whole, rest]


def _by_stations(rows: DataFrame, run, schema: str) -> DataFrame:
    """``run`` over lists of a few stations' whole rows, each in order of date.

    A station has so few rows that fitting it alone spends much of its time on calls.
    """
    return spread_by(rows, "station_id").sortWithinPartitions("station_id", "date").mapInPandas(
        lambda frames: map(run, _whole_stations(frames)), schema)


def _fit_stations(params: BoosterParams, k: int):
    def run(stations: list[pd.DataFrame]) -> pd.DataFrame:
        known = [_xy(own[~own["_future"]]) for own in stations]
        models, last, metrics = _fit_folds(known, params, k)
        ahead = [own[own["_future"]] for own in stations]
        of = np.repeat(np.arange(len(stations)), [len(own) for own in ahead])
        deviation = np.array([_deviation(y) for _, y in known])
        found = _band(pd.concat(ahead), models, deviation[of], last[of])
        return pd.concat([found, metrics.iloc[of].reset_index(drop=True)], axis=1)

    return run


def backtest(series: DataFrame, k: int = 5, params: BoosterParams | None = None) -> DataFrame:
    """Backtest metrics of the learned model per station, over the folds of ``time_series_folds``.

    Stations with too few days for a fold have no row.
    """
    params = params or BoosterParams()

    def run(stations: list[pd.DataFrame]) -> pd.DataFrame:
        _, _, found = _fit_folds([_xy(own) for own in stations], params, k, final=False)
        return found.assign(station_id=[own["station_id"].iloc[0] for own in stations], folds=k)

    return _by_stations(reliable_checkpoint(feature_rows(series)), run,
                        "station_id string, folds int, mae double, rmse double, mape double").where("mae is not null")


def train_models(series: DataFrame, params: BoosterParams | None = None, min_history: int = WARMUP + 6) -> DataFrame:
    """One model per station with at least ``min_history`` days: ``station_id, model, mean, deviation, trained_through``.

    ``model`` is text; mean and deviation are those of demand over the training rows.
    """
    params = params or BoosterParams()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        x, y = _xy(pdf)
        return pd.DataFrame({"station_id": pdf["station_id"].iloc[:1], "model": Booster(params).fit(x, y).to_json(), "mean": y.mean(),
                             "deviation": _deviation(y), "trained_through": pdf["date"].iloc[-1]})

    rows = spread_by(reliable_checkpoint(feature_rows(series, warmup=0).withColumn(
        "_n", F.row_number().over(_by_station())).withColumn("_days", F.count(F.lit(1)).over(Window.partitionBy("station_id"))).where(
        (F.col("_n") > WARMUP) & (F.col("_days") >= min_history)).drop("_n", "_days")), "station_id")
    return rows.groupBy("station_id").applyInPandas(
        run, "station_id string, model string, mean double, deviation double, trained_through date")


def forecast_from_models(models: DataFrame, series: DataFrame, as_of=None, horizon: int = 7) -> DataFrame:
    """Forecast D..D+horizon-1 from ``models`` without training: one row per model and day.

    ``series`` gives the features; days to come carry the mean that is stored with the model.
    """
    a = AsOf.of(as_of)
    days = F.explode(F.sequence(F.lit(a.day), F.lit(a.date(horizon - 1)))).alias("date")
    future = models.select("station_id", days, F.col("mean").alias("daily_swaps"), F.lit(True).alias("_future"))
    known = series.join(models.select("station_id"), "station_id", "left_semi").select(
        "station_id", "date", F.col("daily_swaps").cast("double").alias("daily_swaps"), F.lit(False).alias("_future"))
    rows = feature_rows(known.unionByName(future), keep=("_future",), warmup=0).where("_future")

    def run(own: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        held = stored.iloc[0]
        return _band(own, Booster.from_json(held["model"]), held["deviation"]).assign(trained_through=held["trained_through"])

    found = rows.groupBy("station_id").cogroup(models.groupBy("station_id")).applyInPandas(
        run, "station_id string, date date, predicted_swaps double, confidence_lower double, confidence_upper double, trained_through date")
    return found.withColumn("day_name", F.date_format("date", "EEEE"))


def forecast_demand(series: DataFrame, as_of=None, horizon: int = 7, params: BoosterParams | None = None,
                    model_version: str = MODEL_VERSION, k: int = 5, min_history: int = WARMUP + 1) -> DataFrame:
    """Forecast D..D+horizon-1 per station with a +-1.645 demand-deviation band and backtest metrics.

    Future days carry the mean of the station's training rows as their demand
    (not fed back recursively); the features are rebuilt over the extended
    series in Spark, then the models of a few stations at a time are fitted together.
    Stations with fewer than ``min_history`` days are skipped; below 31 days no
    feature row exists, and below 36 no backtest fold.
    """
    a = AsOf.of(as_of)
    params = params or BoosterParams()
    # the series (stations x days) feeds three branches below: materialise it once
    series = reliable_checkpoint(series)
    w = _by_station()
    ranked = series.withColumn("_idx", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    )
    stats = ranked.filter(F.col("_idx") > WARMUP).groupBy("station_id").agg(
        F.avg("daily_swaps").alias("_mean"), F.max("_n").alias("_n")
    ).filter(F.col("_n") >= min_history)
    hist = series.join(stats.select("station_id"), "station_id", "left_semi").select(
        "station_id", "date", F.col("daily_swaps").cast("double").alias("daily_swaps"), F.lit(False).alias("_future")
    )
    future = stats.select(
        "station_id",
        F.explode(F.sequence(F.lit(a.day), F.lit(a.date(horizon - 1)))).alias("date"),
        F.col("_mean").alias("daily_swaps"),
        F.lit(True).alias("_future"),
    )
    feats = reliable_checkpoint(feature_rows(hist.unionByName(future), keep=("_future",)))
    rows = feats.select("station_id", "date", "daily_swaps", "_future", *FEATURES)
    fitted = _by_stations(rows, _fit_stations(params, k), FORECAST_SCHEMA)
    return fitted.select(
        "station_id", "date", F.date_format("date", "EEEE").alias("day_name"), "predicted_swaps",
        "confidence_lower", "confidence_upper", F.lit(model_version).alias("model_version"), "mae", "rmse", "mape",
    )


def backtest_metrics(forecasts: DataFrame, k: int = 5) -> DataFrame:
    """Per-station backtest metrics of the learned model, as attached to its forecasts."""
    return forecasts.where("mae is not null").groupBy("station_id").agg(
        F.lit(k).cast("int").alias("folds"), F.first("mae").alias("mae"), F.first("rmse").alias("rmse"),
        F.first("mape").alias("mape"),
    )


def latest_forecasts(forecasts: DataFrame, model_version: str | None = None) -> DataFrame:
    """Stored forecasts of one version, one row per station and date: latest created_at, then smallest id."""
    f = forecasts if model_version is None else forecasts.filter(F.col("model_version") == model_version)
    keys = ["station_id", "forecast_date"] + ([] if model_version is not None else ["model_version"])
    order = F.struct(-F.unix_micros("created_at"), F.col("forecast_id"))
    cols = [c for c in f.columns if c not in keys]
    g = f.groupBy(*keys).agg(F.min_by(F.struct(*cols), order).alias("_r"))
    return g.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*f.columns)


def network_forecast(forecasts: DataFrame, model_version: str = "gbt_v2.4", scale: float = 1.0) -> DataFrame:
    """Network daily forecast: sum of the latest station forecasts per date, with implied revenue."""
    f = latest_forecasts(forecasts, model_version)
    g = f.groupBy("forecast_date").agg(F.sum("predicted_swaps").alias("_s"), F.count(F.lit(1)).alias("stations"))
    return g.select(
        "forecast_date",
        round_half_away(F.col("_s") * scale, 0).alias("predicted_swaps"),
        round_half_away(F.col("_s") * scale * 30, 0).alias("predicted_revenue_inr"),
        "stations",
    )


ship_by_value(_booster_module, __import__(__name__, fromlist=["_"]))
