"""Spark session settings used by the library's jobs.

Everything here is plain Spark configuration.  Adaptive query execution is
switched on because most analyses end in small aggregates whose size is only
known at run time: AQE coalesces tiny shuffle partitions, turns a join into a
broadcast join only when the measured side is below the broadcast threshold
(a checked size, with a sort-merge join beyond it) and splits skewed join
partitions, which matters for the best-selling product and the reseller
account that dominate some keys.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on.  Spark's own defaults are kept for everything
# else, in particular the broadcast threshold, so that a cluster's tuning wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None,
    app_name: str = "orderlens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, leave ``master`` unset so the launcher decides.  Local runs
    pass e.g. ``local[8]`` and a shuffle partition count near the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended(spark)
    return spark


def apply_recommended(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended options to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change after start
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster configured.

    Jobs that cut lineage or keep streaming state put their files below this
    folder.  The library never invents a machine-local folder: if the setting
    is missing, the caller has to provide one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured and not current:
        spark.sparkContext.setCheckpointDir(configured)
    configured = configured or current
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and job state before running this job"
        )
    return configured.rstrip("/")
