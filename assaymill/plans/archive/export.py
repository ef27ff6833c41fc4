"""Export the merged table partitioned by project and run year, so projects can be read or overwritten separately."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaymill.functions.columns import named
from assaymill.session import run_concurrently
from assaymill.sources.tables import read_archive
from assaymill.sources.workspace import new_temp_path
from assaymill.study import MERGED_CONTRACT, RUN_DATE

# The run_year partition value for samples without a run date.
NO_YEAR = 0


def _partition_dir_name(project_code: Column) -> Column:
    """Return the project code if it is a portable directory name, otherwise a hash of it."""
    is_path_safe = project_code.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_-]{0,63}\z")
    return F.when(is_path_safe, project_code).otherwise(
        F.concat(F.lit("~"), F.sha2(project_code, 256))
    )


class ProjectExport:
    """A Parquet export partitioned as ``project=<code>/run_year=<year>``. Files contain all merged table columns."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.path = f"{output.rstrip('/')}/samples_by_project.parquet"

    def publish(self, samples: DataFrame) -> None:
        """Overwrite the entire export."""
        _write_partitioned_by_year(
            samples.withColumn("project", _partition_dir_name(F.col("project_code"))),
            self.path,
            "project",
        )

    def publish_project(self, samples: DataFrame, project_code: str) -> None:
        """Overwrite one project's partitions, removing years that no longer have data. Other projects are untouched."""
        dir_name = (
            self.spark.range(1, numPartitions=1)
            .select(_partition_dir_name(F.lit(project_code)))
            .first()[0]
        )
        _write_partitioned_by_year(
            samples.filter(F.col("project_code") == project_code),
            f"{self.path}/project={dir_name}",
        )

    def read(self, project_code: str | None = None) -> DataFrame:
        """Read the samples with their ``run_year``, pruning partitions by ``project_code`` if given."""
        df = self.spark.read.schema(
            f"{MERGED_CONTRACT.schema}, project string, run_year int"
        ).parquet(self.path)
        if project_code is not None:
            df = df.filter(F.col("project") == _partition_dir_name(F.lit(project_code)))
        return df.drop("project")


def _write_partitioned_by_year(
    samples: DataFrame, path: str, *parent_partition_columns: str
) -> None:
    partition_columns = [*parent_partition_columns, "run_year"]
    samples_with_year = samples.withColumn(
        "run_year", F.expr(f"coalesce(year({RUN_DATE}), {NO_YEAR})")
    )
    # Rebalance so that small partitions produce a single file and large ones are split across tasks.
    writer = samples_with_year.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def archive_project_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export the archive by project and year, republish its largest project, and return per-partition statistics."""
    archive = read_archive(spark, tables)
    export = ProjectExport(spark, output or new_temp_path(spark, "export"))
    projects_by_size = (
        archive.groupBy("project_code").count().orderBy(F.desc("count"), "project_code")
    )
    _, largest_project = run_concurrently(
        spark, partial(export.publish, archive), projects_by_size.first
    )
    if largest_project:
        export.publish_project(archive, largest_project["project_code"])
    aggregations = named(
        samples="count(*)",
        subjects="count(DISTINCT subject_id)",
        first_sample_id="min(sample_id)",
        last_sample_id="max(sample_id)",
    )
    return export.read().groupBy("project_code", "run_year").agg(*aggregations)
