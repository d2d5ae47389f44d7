"""A SparkSession set up the way the reports expect.

On a cluster, pass the session you already have: the library reads its
settings and changes none of them. This helper is for scripts and tests that
start their own session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "taskpulse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with adaptive execution and a UTC clock.

    ``checkpoint_dir`` is used only when the session has no
    ``spark.checkpoint.dir`` yet; it must be a folder every executor shares.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        if not spark.conf.get("spark.checkpoint.dir", None):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
