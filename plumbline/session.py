"""SparkSession builders tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study generates more classes than the default codegen cache holds, and evicted classes must be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "plumbline") -> SparkSession:
    """Get or create a session whose master, memory and checkpoint directory come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, driver_memory: str = "8g"
) -> SparkSession:
    """Get or create a local-mode session for tests and experiments."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("plumbline")
        .config(map=SPARK_CONF)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", shuffle_partitions)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
