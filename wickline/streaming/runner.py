"""Shared source readers and query startup for the streaming jobs.

A job stores its checkpoint and tables under one directory. Each micro-batch writes with the label
`batch-<id>`, and a table commits each label only once. When Spark replays a batch after a restart,
committed writes are skipped and the rest are applied, so no row is lost or duplicated.

No job sets a watermark by default, because corrections must be applied however late they arrive.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline import files
from wickline.schemas import INSTANT, LONG, REJECTS, TEXT, TableSpec, struct
from wickline.scratch import checkpoint
from wickline.session import default_settings, single_machine_settings
from wickline.sources import screening
from wickline.sources.tables import Inputs, read_files
from wickline.warehouse.table import Table

FILES_PER_BATCH = 1_000

_INPUT_FILES = TableSpec(
    "input_files", struct(path=TEXT, modificationTime=INSTANT, length=LONG), ("path",)
)

# RocksDB state is not limited by memory, and changelog checkpointing persists only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming source, its micro-batch handler and the target `table` that the handler updates."""

    source: DataFrame
    process: Callable[[DataFrame, str], None]
    table: Table
    folder: str

    def start(self, **trigger) -> StreamingQuery:
        """Start the query from its checkpoint with a trigger such as `processingTime="1 minute"`.

        A stateful job opens one state store per shuffle partition; the partition count is fixed at the first start.
        """
        spark = self.source.sparkSession
        writer = (
            self.source.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(
                lambda batch, batch_id: self.process(batch, f"batch-{batch_id}")
            )
            .trigger(**trigger)
        )
        with default_settings(spark, _STATE_SETTINGS | single_machine_settings(spark)):
            return writer.start()

    def run(self, trigger_interval: str | None = None) -> DataFrame:
        """Process all available input, stop, and return the target table.

        With a `trigger_interval` such as "1 minute", keep polling for input until the query is stopped.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        self.start(**trigger).awaitTermination()
        return self.table.read()


def read_file_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a single file, or the files arriving in a directory, as a stream."""
    parent, _, name = files.as_glob(files.qualified(spark, path)).rpartition("/")
    # Spark can only stream a single file if its path is a glob pattern.
    pattern = f"{parent}/{{{name.removesuffix('.json')}}}" + ".json" * name.endswith(
        ".json"
    )
    return read_files(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), pattern, spec
    )


def read_table_stream(
    inputs: Inputs,
    spec: TableSpec,
    job_folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream an input table in place, whether it consists of one file or many.

    Spark processes each file path only once, so files overwritten since the job last started are copied under
    `job_folder` and streamed from there. This redelivers their old rows, which at-least-once input already allows.
    """
    spark = inputs.spark
    rewritten_path = f"{job_folder}/rewritten/{spec.name}"
    manifest = Table(spark, f"{job_folder}/input_files/{spec.name}", _INPUT_FILES)
    current_files = (
        spark.read.format("binaryFile")
        .load(files.as_glob(inputs.path(spec)))
        .select(*_INPUT_FILES.columns)
    )
    current_files = checkpoint(current_files)
    modified_files = current_files.subtract(manifest.read()).join(
        manifest.read(), "path", "left_semi"
    )
    if paths := [files.as_glob(row["path"]) for row in modified_files.collect()]:
        rewritten_df = reduce(
            DataFrame.union, (read_files(spark.read, path, spec) for path in paths)
        )
        rewritten_df.write.parquet(rewritten_path, mode="append")
    manifest.replace(current_files)
    return read_file_stream(spark, inputs.path(spec), spec, files_per_batch).union(
        read_file_stream(spark, rewritten_path, spec, files_per_batch)
    )


def quarantine(screened: DataFrame, folder: str, label: str) -> None:
    """Upsert a batch's rejected rows and their rejection reasons into the job's quarantine table."""
    rejects = (
        screening.filter_rejected(screened)
        .select(*REJECTS.columns)
        .dropDuplicates(["source_id"])
    )
    quarantine_table(screened.sparkSession, folder).upsert(rejects, label)


def quarantine_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/quarantine", REJECTS)
