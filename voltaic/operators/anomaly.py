"""Anomaly detection: isolation forests for batteries and swaps, rules for stations.

The isolation forest (Liu, Ting and Zhou, 2008) is fitted and applied as a
Spark job:

1. **Sample.**  Each tree needs psi = min(256, n) rows.  A seeded hash of the
   row id keeps about 1.5 x psi x trees rows of the whole input (all rows when
   the input is small), and a second per-(row, tree) hash assigns them to
   trees; each tree keeps its psi smallest hashes.  The sample's size is fixed
   by (trees, psi), never by the input size.
2. **Fit.**  ``groupBy("tree").applyInPandas`` builds one tree per task group.
3. **Score.**  The fitted forest (at most trees x (2 psi - 1) nodes, a proven
   size bound) is broadcast and every row is standardised and scored in Arrow
   batches by ``mapInPandas``; the flag threshold is the (1 - contamination)
   quantile of the training scores from ``percentile_approx``.

A ``Detector`` holds all that scoring needs, so it can be stored and applied to
later rows without fitting again.

Everything is keyed by hashes and seeds, so a rerun gives the same scores
under any partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltaic.functions.asof import AsOf
from voltaic.functions.exprs import clip, hour_peak_flag, md5_id, round_half_away
from voltaic.functions.medians import exact_medians
from voltaic.functions.parallel import spread_by
from voltaic.functions.shipping import ship_by_value
from voltaic.session import reliable_checkpoint
from voltaic.sources.writers import publish_versioned, read_current

BATTERY_FEATURES = [
    "current_health", "cycle_count", "thermal_stress_score", "avg_temperature", "peak_temperature",
    "degradation_rate",
]
SWAP_FEATURES = ["duration_seconds", "energy_delivered_kwh", "revenue_inr", "soh_at_swap", "hour", "is_peak_hour"]

N_TREES = 200
MAX_SAMPLES = 256
SEED = 42
_MASK53 = (1 << 53) - 1


def _unit_hash(*cols) -> F.Column:
    """A uniform number in [0, 1) from a seeded 64-bit hash."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(_MASK53)).cast("double") / float(1 << 53)


# --- features -----------------------------------------------------------------


def battery_anomaly_features(batteries: DataFrame) -> DataFrame:
    """Six battery features as doubles, each NULL replaced by the batch median of that feature."""
    b = batteries
    if "degradation_rate" not in b.columns:
        b = b.withColumn(
            "degradation_rate",
            (F.lit(1.0) - F.col("current_health")) / F.greatest(F.col("cycle_count"), F.lit(1)) * 100,
        )
    b = b.select("battery_id", *[F.col(c).cast("double").alias(c) for c in BATTERY_FEATURES])
    b = reliable_checkpoint(b)
    gaps = b.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in BATTERY_FEATURES]).first()
    medians = exact_medians(b, [c for c in BATTERY_FEATURES if gaps[c]])
    return b.select("battery_id", *[F.coalesce(c, F.lit(medians.get(c))).alias(c) for c in BATTERY_FEATURES])


def swap_anomaly_features(swaps: DataFrame) -> DataFrame:
    """Duration, energy, revenue, SOH at swap, UTC hour and peak flag as doubles; NULLs become 0."""
    h = F.hour("timestamp")
    cols = {
        "duration_seconds": F.col("duration_seconds"),
        "energy_delivered_kwh": F.col("energy_delivered_kwh"),
        "revenue_inr": F.col("revenue_inr"),
        "soh_at_swap": F.col("soh_at_swap"),
        "hour": h,
        "is_peak_hour": hour_peak_flag(h),
    }
    return swaps.select(
        "event_id", *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in cols.items()]
    )


def feature_statistics(df: DataFrame, cols: list[str]) -> tuple[int, dict[str, tuple[float, float]]]:
    """Row count, and mean and population deviation of each column (1 for a constant column)."""
    row = df.agg(F.count(F.lit(1)), *[f(c) for c in cols for f in (F.avg, F.stddev_pop)]).first()
    return row[0], {c: (row[1 + 2 * i] or 0.0, row[2 + 2 * i] or 1.0) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: list[str], statistics: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Add z-scores ``z_<column>``, by the batch's own statistics or those of an earlier fit."""
    statistics = statistics or feature_statistics(df, cols)[1]
    return df.select("*", *[((F.col(c) - statistics[c][0]) / statistics[c][1]).alias(f"z_{c}") for c in cols])


# --- isolation forest ------------------------------------------------------------


def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


TREE_SCHEMA = (
    "tree int, psi int, feature array<int>, threshold array<double>, left array<int>, right array<int>, "
    "size array<int>"
)


def _build_tree(n_features: int, seed: int):
    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        X = pdf[[f"x{i}" for i in range(n_features)]].to_numpy(dtype=float)
        psi = X.shape[0]
        rng = np.random.default_rng([seed, t])
        limit = max(1, math.ceil(math.log2(max(psi, 2))))
        feat, thr, left, right, size = [], [], [], [], []

        def node(rows, depth):
            i = len(feat)
            feat.append(-1)
            thr.append(0.0)
            left.append(-1)
            right.append(-1)
            size.append(int(rows.size))
            if depth >= limit or rows.size <= 1:
                return i
            sub = X[rows]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size == 0:
                return i
            j = int(usable[rng.integers(usable.size)])
            cut = float(rng.uniform(lo[j], hi[j]))
            go = sub[:, j] < cut
            feat[i], thr[i] = j, cut
            li = node(rows[go], depth + 1)
            ri = node(rows[~go], depth + 1)
            left[i], right[i] = li, ri
            return i

        node(np.arange(psi), 0)
        return pd.DataFrame(
            {"tree": [t], "psi": [psi], "feature": [feat], "threshold": [thr], "left": [left], "right": [right],
             "size": [size]}
        )

    return build


def fit_isolation_forest(df: DataFrame, n: int, id_col: str, cols: list[str], n_trees: int = N_TREES,
                         max_samples: int = MAX_SAMPLES, seed: int = SEED) -> list[dict]:
    """Fit a forest to the ``n`` rows of ``df`` on executors; returns the trees (at most trees x (2 psi - 1) nodes)."""
    if n == 0:
        return []
    psi = min(max_samples, n)
    keep = min(1.0, 1.5 * psi * n_trees / n)
    per_tree = min(1.0, 1.5 * psi / (n * keep))
    kept = df.filter(_unit_hash(F.col(id_col), F.lit(seed)) < F.lit(keep))
    trees = F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: _unit_hash(F.col(id_col), F.lit(seed + 1), t) < F.lit(per_tree),
    )
    assigned = kept.select(
        F.explode(trees).alias("tree"), F.col(id_col), *[F.col(c).alias(f"x{i}") for i, c in enumerate(cols)]
    ).withColumn("_h", _unit_hash(F.col(id_col), F.lit(seed + 2), F.col("tree")))
    ranked = assigned.withColumn("_r", F.row_number().over(Window.partitionBy("tree").orderBy("_h", id_col)))
    sample = ranked.filter(F.col("_r") <= psi).drop("_r", "_h", id_col)
    built = spread_by(sample, "tree").groupBy("tree").applyInPandas(_build_tree(len(cols), seed), TREE_SCHEMA)
    return [r.asDict() for r in built.orderBy("tree").collect()]


def _path_lengths(trees: list[dict], X: np.ndarray) -> np.ndarray:
    total = np.zeros(X.shape[0])
    for tr in trees:
        feat = np.asarray(tr["feature"])
        thr = np.asarray(tr["threshold"], dtype=float)
        left = np.asarray(tr["left"])
        right = np.asarray(tr["right"])
        size = np.asarray(tr["size"], dtype=float)
        node = np.zeros(X.shape[0], dtype=np.int64)
        depth = np.zeros(X.shape[0])
        active = feat[node] >= 0
        while active.any():
            rows = np.flatnonzero(active)
            f = feat[node[rows]]
            go = X[rows, f] < thr[node[rows]]
            node[rows] = np.where(go, left[node[rows]], right[node[rows]])
            depth[rows] += 1
            active = feat[node] >= 0
        adj = np.array([_c(s) for s in size])
        total += depth + adj[node]
    return total / max(len(trees), 1)


@dataclass(frozen=True)
class Detector:
    """A fitted isolation forest: the features' statistics, the trees and the score above which a row is flagged."""

    statistics: dict[str, tuple[float, float]]
    trees: list[dict]
    threshold: float | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``raw_score``, ``2^(-E[h(x)] / c(psi))``: rows are standardised and scored in Arrow batches."""
        cols = list(self.statistics)
        mean, deviation = np.array(list(self.statistics.values())).T
        shared = df.sparkSession.sparkContext.broadcast(self.trees)
        norm = _c(self.trees[0]["psi"]) or 1.0 if self.trees else 1.0

        def scored(batches):
            for pdf in batches:
                x = (pdf[cols].to_numpy(dtype=float) - mean) / deviation
                yield pdf.assign(raw_score=np.power(2.0, -_path_lengths(shared.value, x) / norm))

        return df.mapInPandas(scored, T.StructType([*df.schema.fields, T.StructField("raw_score", T.DoubleType())]))

    def flag(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` that score above the threshold, with their ``raw_score``."""
        return self.score(df).filter(F.col("raw_score") > F.lit(self.threshold))

    def save(self, spark: SparkSession, root: str, version: str) -> None:
        """Publish the detector as two small tables under ``root``."""
        statistics = spark.createDataFrame([(c, *v, self.threshold) for c, v in self.statistics.items()],
                                           "feature string, mean double, deviation double, threshold double")
        publish_versioned({"statistics": statistics.coalesce(1), "trees": spark.createDataFrame(self.trees, TREE_SCHEMA)}, root, version)

    @classmethod
    def load(cls, spark: SparkSession, root: str, features: list[str]) -> Detector:
        """The detector last published under ``root``, fitted on ``features``."""
        rows = {r["feature"]: r for r in read_current(spark, root, "statistics").collect()}
        trees = [r.asDict() for r in read_current(spark, root, "trees").orderBy("tree").collect()]
        return cls({c: (rows[c]["mean"], rows[c]["deviation"]) for c in features}, trees, rows[features[0]]["threshold"])


def fit_detector(df: DataFrame, id_col: str, cols: list[str], contamination: float,
                 n_trees: int = N_TREES, seed: int = SEED) -> tuple[Detector, DataFrame]:
    """Fit on ``df``; the share ``contamination`` of its rows scores above the threshold.

    Returns the detector and ``df`` with ``raw_score``, which the threshold needed anyway.
    """
    df = reliable_checkpoint(df)  # read for the statistics, the sample and the scores
    n, statistics = feature_statistics(df, cols)
    trees = fit_isolation_forest(standardize(df, cols, statistics), n, id_col, [f"z_{c}" for c in cols], n_trees=n_trees, seed=seed)
    detector = Detector(statistics, trees)
    scored = reliable_checkpoint(detector.score(df))
    threshold = scored.agg(F.percentile_approx("raw_score", 1.0 - contamination, 100000)).first()[0]
    return replace(detector, threshold=threshold), scored


def isolation_scores(df: DataFrame, id_col: str, cols: list[str], contamination: float,
                     n_trees: int = N_TREES, seed: int = SEED) -> DataFrame:
    """Fit a detector on ``df`` and score it; adds ``raw_score`` and ``is_flagged``."""
    detector, scored = fit_detector(df, id_col, cols, contamination, n_trees, seed)
    return scored.withColumn("is_flagged", F.col("raw_score") > F.lit(detector.threshold))


def _normalised(raw) -> F.Column:
    return round_half_away(clip((raw - 0.3) / 0.7, 0.0, 1.0), 4)


def _reasons(rules: list[tuple[F.Column, str]], default: str) -> F.Column:
    fired = F.array_compact(F.array(*[F.when(c, F.lit(t)) for c, t in rules]))
    return F.when(F.size(fired) == 0, F.lit(default)).otherwise(F.array_join(fired, "; "))


def battery_anomalies(batteries: DataFrame, contamination: float = 0.05, n_trees: int = N_TREES) -> DataFrame:
    """Outlying batteries by health and thermal profile, with score, severity and reasons."""
    feats = battery_anomaly_features(batteries)
    s = isolation_scores(feats, "battery_id", BATTERY_FEATURES, contamination, n_trees).filter("is_flagged")
    score = _normalised(F.col("raw_score"))
    reasons = _reasons(
        [
            (F.col("thermal_stress_score") > 0.7, "thermal stress above 0.7"),
            (F.col("current_health") < 0.65, "SOH below 0.65"),
            (F.col("cycle_count") > 1600, "more than 1600 cycles"),
            (F.col("peak_temperature") > 50, "peak temperature above 50 C"),
        ],
        "statistical outlier",
    )
    return s.select(
        "battery_id", F.lit("degradation_anomaly").alias("anomaly_type"), score.alias("score"),
        F.when(score > 0.8, "critical").when(score > 0.5, "warning").otherwise("info").alias("severity"),
        reasons.alias("description"),
    )


def swap_anomalies(swaps: DataFrame, contamination: float = 0.03, n_trees: int = N_TREES) -> DataFrame:
    """Outlying swaps by duration, energy, revenue, pack health and hour, with score, severity and reasons."""
    feats = swap_anomaly_features(swaps)
    return _described_swaps(isolation_scores(feats, "event_id", SWAP_FEATURES, contamination, n_trees).filter("is_flagged"))


def fit_swap_detector(swaps: DataFrame, contamination: float = 0.03, n_trees: int = N_TREES) -> Detector:
    """The detector of ``swap_anomalies``, to keep and apply to later swaps."""
    return fit_detector(swap_anomaly_features(swaps), "event_id", SWAP_FEATURES, contamination, n_trees)[0]


def score_new_swaps(swaps: DataFrame, detector: Detector) -> DataFrame:
    """Outlying swaps by a detector fitted earlier; each swap is judged by itself, whatever comes with it."""
    return _described_swaps(detector.flag(swap_anomaly_features(swaps)))


def _described_swaps(flagged: DataFrame) -> DataFrame:
    score = _normalised(F.col("raw_score"))
    reasons = _reasons(
        [
            (F.col("duration_seconds") > 240, "swap took longer than 240 s"),
            (F.col("duration_seconds") < 20, "swap faster than 20 s"),
            (F.col("energy_delivered_kwh") > 5, "energy above 5 kWh"),
            (F.col("soh_at_swap") < 0.6, "pack SOH below 0.6 handed out"),
        ],
        "statistical outlier",
    )
    return flagged.select(
        "event_id", F.lit("suspicious_swap").alias("anomaly_type"), score.alias("score"),
        F.when(score > 0.75, "critical").when(score > 0.45, "warning").otherwise("info").alias("severity"),
        reasons.alias("description"),
    )


def station_anomalies(stations: DataFrame) -> DataFrame:
    """Rule findings: racks over 98 % full, operational stations under 5 % stock."""
    u = F.col("inventory_count") / F.greatest(F.col("capacity"), F.lit(1))
    over = u > 0.98
    low = (~over) & (u < 0.05) & (F.col("status") == "operational")
    s = stations.withColumn("_u", u).filter(over | low)
    return s.select(
        "station_id", F.lit("station").alias("entity_type"),
        F.when(over, "inventory_discrepancy").otherwise("critical_low_inventory").alias("anomaly_type"),
        F.when(over, "warning").otherwise("critical").alias("severity"),
        F.when(over, 0.85).otherwise(0.95).alias("score"),
        round_half_away(F.col("_u") * 100, 0).alias("utilization_pct"),
    )


def _station_description():
    return F.when(
        F.col("anomaly_type") == "inventory_discrepancy",
        F.format_string("rack reported %.0f%% full", F.col("utilization_pct")),
    ).otherwise(F.format_string("operational with %.0f%% stock", F.col("utilization_pct")))


def findings(batteries: DataFrame | None, swaps: DataFrame | None, stations: DataFrame | None,
             battery_contamination: float = 0.05, swap_contamination: float = 0.03,
             n_trees: int = N_TREES) -> DataFrame | None:
    """Union of the detectors whose input is given and non-empty, as (entity_type, entity_id, ...)."""
    parts = []
    if batteries is not None and not batteries.isEmpty():
        b = battery_anomalies(batteries, battery_contamination, n_trees)
        parts.append(b.select(F.lit("battery").alias("entity_type"), F.col("battery_id").alias("entity_id"),
                              "anomaly_type", "severity", "score", "description"))
    if swaps is not None and not swaps.isEmpty():
        s = swap_anomalies(swaps, swap_contamination, n_trees)
        parts.append(s.select(F.lit("swap").alias("entity_type"), F.col("event_id").alias("entity_id"),
                              "anomaly_type", "severity", "score", "description"))
    if stations is not None and not stations.isEmpty():
        st = station_anomalies(stations)
        parts.append(st.select("entity_type", F.col("station_id").alias("entity_id"), "anomaly_type", "severity",
                               "score", _station_description().alias("description")))
    if not parts:
        return None
    return reduce(DataFrame.unionByName, parts)


def anomaly_report(batteries: DataFrame | None, swaps: DataFrame | None, stations: DataFrame | None,
                   **kw) -> DataFrame | None:
    """All findings by descending score, each row carrying the total and counts per severity."""
    f = findings(batteries, swaps, stations, **kw)
    if f is None:
        return None
    totals = f.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("severity") == "critical").alias("n_critical"),
        F.count_if(F.col("severity") == "warning").alias("n_warning"),
        F.count_if(F.col("severity") == "info").alias("n_info"),
    )
    return (
        f.crossJoin(F.broadcast(totals))
        .select("entity_type", "entity_id", "anomaly_type", "severity", "score", "description", "total",
                "n_critical", "n_warning", "n_info")
        .orderBy(F.desc("score"), "entity_type", "entity_id")
    )


def anomaly_records(found: DataFrame, as_of=None) -> DataFrame:
    """Findings as stored records: deterministic id from entity, type and as_of; detected at as_of."""
    a = AsOf.of(as_of)
    return found.select(
        md5_id("entity_type", "entity_id", "anomaly_type", F.lit(a.ts.isoformat())).alias("anomaly_id"),
        "entity_type", "entity_id", "anomaly_type", "severity", "score", "description",
        a.lit.alias("detected_at"), F.lit(False).alias("is_resolved"),
    )


def top_anomalies(records: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest-scoring stored findings, ties by id."""
    return (
        records.orderBy(F.desc("score"), F.asc("anomaly_id"))
        .limit(n)
        .select("anomaly_id", "entity_type", "entity_id", "anomaly_type", "severity", "score", "detected_at")
    )


ship_by_value(__import__(__name__, fromlist=["_"]))
