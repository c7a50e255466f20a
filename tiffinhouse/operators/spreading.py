"""Increase parallelism for tables that are small on disk but expensive to process per row."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tiffinhouse.storage.files import FileSystem

# Spark's minimum file split size is 4 MB, and that much compressed JSON takes seconds to parse.
_MIN_BYTES_PER_TASK = 2**18
_TARGET_BYTES_PER_CORE = 2**21


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Hash-repartition a file scan by `partition_cols` if it would otherwise leave most cores idle."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df._jdf.inputFiles()
    if not 0 < len(files) <= num_cores // 2:
        return df
    total_bytes = sum(map(FileSystem(spark).size, map(unquote, files)))
    num_partitions = min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions, *partition_cols)
        if num_partitions > len(files)
        and total_bytes < num_cores * _TARGET_BYTES_PER_CORE
        else df
    )
