"""Recommended session settings for the jobs.

The jobs compute every time in integer microseconds and render text without
the session time zone, so results do not depend on these settings; they
only affect speed and how TIMESTAMP columns are displayed.

``spark.sql.constraintPropagation.enabled``
    Catalyst derives constraints from every alias of every projection. The
    session plans carry many derived columns (parsed times, sort keys,
    session windows), and constraint derivation then dominates planning:
    seconds per query that do not shrink with the data. The jobs do not rely
    on inferred filters, so switching it off is safe for them.
``-XX:-DontCompileHugeMethods`` (JVM option, set when the JVMs start)
    The generated code for time parsing and line validation can exceed the
    size up to which the JIT compiles a method; without this option such
    methods stay interpreted and run several times slower. Pass it in
    ``spark.driver.extraJavaOptions`` and ``spark.executor.extraJavaOptions``.
``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``
    Kept off. Merging each partition's sessions before the shuffle would
    ship fewer rows for a busy key, but the late-data check then applies to
    the merged sessions: a row whose own window has closed is kept when it
    falls inside an open session, which changes what counts as late.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

LEAN_PLANNING = {"spark.sql.constraintPropagation.enabled": "false"}

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **LEAN_PLANNING,
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "false",
}


# JVM options to pass when the driver and executors start.
RECOMMENDED_JAVA_OPTIONS = "-XX:-DontCompileHugeMethods"


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to ``spark`` and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark
