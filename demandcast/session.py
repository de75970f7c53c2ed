"""A SparkSession with the settings the jobs are planned for.

On a cluster most of these come from the cluster's own configuration; ``get_session`` only fills in what is
unset, and never a shared folder: ``spark.checkpoint.dir`` must name storage every executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (coalesces small shuffle partitions, splits skewed join
# partitions, turns joins into broadcasts only when a side is measured small at run time) and a fixed session
# time zone, so timestamps without zone read the same everywhere.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def get_session(app_name: str = "demandcast", shuffle_partitions: int | None = None) -> SparkSession:
    """The active session, or a new one, with :data:`RECOMMENDED` applied where the configuration is unset.

    ``shuffle_partitions`` sizes shuffles for the data at hand (aim for 128-256 MB per partition after
    map-side aggregation); adaptive execution then merges partitions that come out small.
    """
    builder = SparkSession.builder.appName(app_name)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return spark
