"""Replay existing tables through a streaming job to backfill its outputs before it goes live."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffinhouse.catalog import Table
from tiffinhouse.concurrency import run_concurrently
from tiffinhouse.storage.scratch import new_scratch_path
from tiffinhouse.storage.warehouse import Tables
from tiffinhouse.streaming.job import FILES_PER_BATCH, StreamJob

# Rows are hashed into three partitions ("waves"), regardless of event time. The job processes the first, stops,
# and restarts from its checkpoint to process the rest.
_WAVES_BY_SESSION = ((0,), (1, 2))
_WAVE_COUNT = sum(map(len, _WAVES_BY_SESSION))


def backfill(
    job: StreamJob,
    tables: Tables,
    input_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream all rows of the input tables through the job and return its result.

    Each micro-batch reads roughly one hash partition, capped at `files_per_batch` files per input.
    Pass the `input_dir` that the live job will read so its checkpoint records these files as processed.
    """
    spark = job.warehouse.spark
    fs = job.warehouse.file_system
    input_dir = input_dir or new_scratch_path(spark, "inbox")
    staging_dir = f"{input_dir}/_backfill"

    def stage_partitions(table: Table) -> None:
        df = tables.read(table).withColumn(
            "wave", expr(f"pmod(xxhash64(*), {_WAVE_COUNT})")
        )
        df.write.partitionBy("wave").parquet(f"{staging_dir}/{table.name}")
        fs.make_folder(f"{input_dir}/{table.name}")

    def publish_partition(table: Table, partition: int) -> int:
        source = f"{staging_dir}/{table.name}/wave={partition}"
        target = f"{input_dir}/{table.name}/backfill-{partition}"
        if not fs.exists(source):
            return 0
        fs.move(source, target)
        return fs.count_data_files(target)

    run_concurrently(spark, [partial(stage_partitions, table) for table in job.inputs])
    for partitions in _WAVES_BY_SESSION:
        max_file_count = max(
            sum(publish_partition(table, partition) for partition in partitions)
            for table in job.inputs
        )
        job.start(
            input_dir,
            min(math.ceil(max_file_count / len(partitions)) or 1, files_per_batch),
        ).awaitTermination()
    return job.result()
