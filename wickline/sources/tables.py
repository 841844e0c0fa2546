"""Read input tables stored as `<name>.parquet` or `<name>.json`, each a single file or a directory of files.

JSON files use the JSON Lines format, so a fetcher can append responses as they arrive. A `payload` may be
a nested object or a string; encoding it as a string prevents a malformed payload from corrupting the record.

A warehouse directory can also be used as input, in which case its current ledger and stage tables are read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wickline import files, schemas
from wickline.schemas import TableSpec
from wickline.warehouse.layout import Warehouse


def read_files(
    reader: DataFrameReader | DataStreamReader, path: str, spec: TableSpec
) -> DataFrame:
    """Read JSON Lines if the path ends in `.json`, otherwise Parquet. Malformed JSON records raise an error."""
    if path.endswith(".json"):
        return (
            reader.schema(spec.schema)
            .options(mode="FAILFAST", timeZone="UTC")
            .json(path)
        )
    return reader.schema(spec.schema).parquet(path)


def _table_property(spec: TableSpec) -> property:
    return property(lambda inputs: inputs.read(spec), doc=f"The table `{spec.name}`.")


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        json_path = f"{self.folder}/{spec.name}.json"
        return (
            json_path
            if files.exists(self.spark, json_path)
            else f"{self.folder}/{spec.name}.parquet"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        path = self.path(spec)
        if spec in schemas.STORED_TABLES and not files.exists(self.spark, path):
            warehouse_table = Warehouse(self.spark, self.folder).table(spec.name)
            if warehouse_table.version():
                return warehouse_table.read()
        return read_files(self.spark.read, path, spec)

    def by_name(self, *specs: TableSpec) -> dict[str, DataFrame]:
        return {spec.name: self.read(spec) for spec in specs}

    job_definitions = _table_property(schemas.JOB_DEFINITIONS)
    job_runs = _table_property(schemas.JOB_RUNS)
    stocks = _table_property(schemas.STOCKS)
    profiles = _table_property(schemas.PROFILES)
    candles = _table_property(schemas.CANDLES)
    raw_listings = _table_property(schemas.RAW_LISTINGS)
    raw_profiles = _table_property(schemas.RAW_PROFILES)
    raw_candles = _table_property(schemas.RAW_CANDLES)
    candle_updates = _table_property(schemas.CANDLE_UPDATES)
