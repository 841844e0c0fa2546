"""Cross-table audits of referential integrity, missing values and job run lineage."""

from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from wickline.schemas import FLOAT, TEXT, TableSpec
from wickline.warehouse.constraints import orphans

# SQL literals for the defaults that decoders substitute when the vendor omits a value.
_DEFAULTS = {TEXT: "''", FLOAT: "0"}


def find_orphaned_keys(
    specs: Iterable[TableSpec], read_table: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Find values missing from the parent table for every foreign key declared in `specs`."""
    orphan_dfs = (
        orphans(read_table(spec), column, read_table(parent), *parent.key).select(
            F.lit(spec.name).alias("child_table"),
            F.lit(parent.name).alias("parent_table"),
            F.col("missing_key").cast("string"),
            "row_count",
        )
        for spec in specs
        for column, parent in spec.parents.items()
    )
    return reduce(DataFrame.union, orphan_dfs)


def count_missing_values(
    specs: Iterable[TableSpec], read_table: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Count nulls and default values per column in one scan per table. Required columns fail if they contain nulls."""

    def build_counts_sql(spec: TableSpec, field: StructField) -> str:
        return f"""struct(
            '{field.name}' AS column_name,
            count(*) AS row_count,
            count(*) - count(`{field.name}`) AS null_count,
            count_if(`{field.name}` = {_DEFAULTS.get(field.dataType, "NULL")}) AS default_count,
            {field.name in spec.required} AS required)"""

    def audit_table(spec: TableSpec) -> DataFrame:
        column_stats = read_table(spec).agg(
            F.array(
                *(F.expr(build_counts_sql(spec, field)) for field in spec.schema)
            ).alias("columns")
        )
        return column_stats.select(
            F.lit(spec.name).alias("table_name"), F.inline("columns")
        )

    passed = ~F.col("required") | (F.col("null_count") == 0)
    return reduce(DataFrame.union, map(audit_table, specs)).withColumn("passed", passed)


def run_lineage(
    job_definitions: DataFrame,
    job_runs: DataFrame,
    stocks: DataFrame,
    profiles: DataFrame,
    candles: DataFrame,
) -> DataFrame:
    """Count staged rows by the run that last wrote them. Rows with no known run are counted in one `detached` row."""
    state = (
        F.when(F.col("success"), "succeeded")
        .when(~F.col("success"), "failed")
        .otherwise("open")
    )
    job_names = job_definitions.select(
        F.col("id").alias("job_definition_id"), F.col("name").alias("job_name")
    )
    runs = job_runs.join(job_names, "job_definition_id", "left").select(
        "id", "job_name", state.alias("state")
    )
    detached = job_runs.sparkSession.range(1, numPartitions=1).select(
        F.lit("detached").alias("state")
    )

    staged_dfs = [
        stocks.select("job_run_id", F.lit(True).alias("is_stock")),
        profiles.select("job_run_id", F.lit(True).alias("is_profile")),
        candles.select(
            "job_run_id",
            "symbol",
            "ts",
            (F.col("modified") > F.col("created")).alias("is_corrected"),
        ),
    ]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    known_run_ids = job_runs.select(
        F.col("id").alias("job_run_id"), F.col("id").alias("owner")
    )
    count_exprs = {
        "stocks": F.count("is_stock"),
        "profiles": F.count("is_profile"),
        "candles": F.count("ts"),
        "corrected": F.count_if("is_corrected"),
        "symbols": F.count_distinct("symbol"),
    }
    grouped_by_run = (
        reduce(union_by_name, staged_dfs)
        .join(known_run_ids, "job_run_id", "left")
        .groupBy("owner")
    )
    totals = grouped_by_run.agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    lineage = union_by_name(runs, detached).join(
        totals, F.col("id").eqNullSafe(F.col("owner")), "left"
    )
    return (
        lineage.drop("owner")
        .withColumnRenamed("id", "job_run_id")
        .fillna(0, list(count_exprs))
    )
