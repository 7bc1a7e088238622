"""SparkSession factory for running jobs locally. On a cluster, supply your own session."""

from pyspark.sql import SparkSession


def create_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local session with `cores` threads, tuned so small inputs use all of them."""
    spark_conf = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Model fitting repeatedly allocates and frees large arrays, so let malloc reuse the memory.
        "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
        "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("wattline")
    return builder.config(map=spark_conf).getOrCreate()
