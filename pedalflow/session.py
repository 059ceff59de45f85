"""SparkSession setup for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession


def build_session(
    local_cores: int | None = None, driver_memory: str = "4g"
) -> SparkSession:
    """Get or create a session on the master set by spark-submit, or in local mode if `local_cores` is given."""
    builder = (
        SparkSession.builder.appName("pedalflow")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Split skewed join partitions even if that introduces an extra shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # A run generates several hundred classes, and streaming queries reuse them in every micro-batch.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.codegen.useIdInClassName", "false")
        # Capturing Python call sites costs several JVM calls per expression.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", driver_memory)
            .config("spark.sql.shuffle.partitions", local_cores)
            # Listing local files on the driver is faster than launching tasks to do it.
            .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "10000")
            # Short tasks spend much of their time allocating memory, so use small pages and tune the heap for reuse.
            .config("spark.buffer.pageSize", "4m")
            .config(
                "spark.driver.extraJavaOptions",
                "-XX:+UseParallelGC -Xms2g -Xmn1g -XX:MetaspaceSize=512m",
            )
        )
    return builder.getOrCreate()
