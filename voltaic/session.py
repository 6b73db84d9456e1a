"""Session construction and the shared folders a job may write to.

Jobs cut long lineages with reliable checkpoints in the folder the cluster
names in ``spark.checkpoint.dir``, or under ``spark.sql.warehouse.dir`` if none
is named; they never use a machine-local temporary folder.  Written outputs of the catalogue's jobs go under
``voltaic.output.dir`` when set, else a ``voltaic-output`` folder beside the
checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "voltaic", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the library relies on (UTC clock, adaptive execution, no UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Days, hours and weekdays are UTC throughout; Spark derives them in the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Applies ``spark.checkpoint.dir`` if only the setting is present, and a folder in the warehouse, which the
    whole cluster shares too, if it is not.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Root folder for the catalogue's written outputs."""
    configured = spark.conf.get("voltaic.output.dir", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    # the checkpoint dir is a per-application sub-folder; keep outputs beside it
    parent = base.rsplit("/", 1)[0]
    return f"{parent}/voltaic-output"
