"""Session construction for command-line runs and local work."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans shuffles at run
# time (coalescing small partitions, splitting skewed ones). Spark lower-cases
# non-ASCII text with the JVM's default locale, so the JVMs are pinned to a
# locale whose case mapping is the plain Unicode one (no Turkish dotless i).
JVM_LOCALE = "-Duser.language=en -Duser.country=US"

DEFAULT_CONF = {
    "spark.driver.extraJavaOptions": JVM_LOCALE,
    "spark.executor.extraJavaOptions": JVM_LOCALE,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "tagstats", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
