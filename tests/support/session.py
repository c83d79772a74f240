"""SparkSession setup for the test suite."""

from salecast import get_session

# The suite runs thousands of tiny jobs, so startup overhead dominates. Favor fast JIT compilation and cache compiled code.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.driver.memory": "6g",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


def start_session():
    """Return a local SparkSession that uses all cores."""
    return get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **_FAST_STARTUP_CONF}
    )
