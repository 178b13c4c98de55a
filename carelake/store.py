"""Stored tables: versioned writes published through the catalog.

A table is written to a new version folder under the database's location and
only then made current by one ``CREATE OR REPLACE VIEW``, whatever its columns
were before.  So a reader never sees a half-written or missing table under its
name, and a failed run leaves the previous version current.  Earlier version
folders are left in place for readers still using them; removing them is a
retention decision for the operator.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.session import run_folder, work_dir

DEFAULT_DATABASE = "carelake"


def database_location(spark: SparkSession, database: str) -> str:
    return f"{work_dir(spark)}/carelake/catalog/{database}.db"


def ensure_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
    """Create the database if it is missing, located under the shared work folder."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{database_location(spark, database)}'")


def publish(spark: SparkSession, df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> str:
    """Write ``df`` as a new version of ``database.name`` and make it current; returns the table name."""
    ensure_database(spark, database)
    version = f"{database_location(spark, database)}/{name}/v-{uuid.uuid4().hex}"
    df.write.parquet(version)
    full = f"`{database}`.`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{version}`")
    return full


def write_version(spark: SparkSession, df: DataFrame, name: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Publish ``df`` and return the stored table."""
    return spark.table(publish(spark, df, name, database))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Cuts the lineage, and survives the loss of any executor.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
