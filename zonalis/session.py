"""Spark session setup for command-line jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from zonalis.scale.scratch import is_local

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Results do not depend on these settings; any session can be passed to the library.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def start_session(
    app_name: str = "zonalis", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, leaving master and resources to spark-submit."""
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**RECOMMENDED_CONFIG, **(options or {})}.items()))
    )
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        # The default 200 partitions, each with a state store when streaming, overload one machine.
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark
