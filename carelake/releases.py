"""Releases: tables that change together, in one step.

A release writes each table's rows to a folder of their own and then adds one
line to a manifest; that line makes them all current.  The named tables are
views that ask the manifest which folders to read, so readers see either the
release before or the new one, and never a part of one that was stopped.
Releases are written by one job at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.store import DEFAULT_DATABASE, ensure_database


def new_release() -> str:
    """A name for the next release; later ones sort after it."""
    return f"r{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Releases:
    """The tables under ``folder``: ``whole`` ones are replaced by each release, ``growing`` ones gain rows."""

    def __init__(self, spark: SparkSession, folder: str, whole: tuple[str, ...], growing: tuple[str, ...]):
        self.spark, self.folder, self.whole, self.growing = spark, folder, whole, growing
        self.manifest = f"{folder}/manifest"

    def exist(self) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.manifest}/_SUCCESS")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def query(self, table: str) -> str:
        """SQL text that reads the current rows of ``table``; Spark then opens only the folders it needs."""
        which = "IN (SELECT value" if table in self.growing else "= (SELECT max(value)"
        return f"SELECT * EXCEPT (release) FROM parquet.`{self.folder}/{table}` WHERE release {which} FROM text.`{self.manifest}`)"

    def table(self, name: str) -> DataFrame:
        return self.spark.sql(self.query(name))

    def store(self, release: str, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows of ``name`` for a release to come and read them back; its readers don't see them yet."""
        path = f"{self.folder}/{name}/release={release}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self, tables: dict[str, DataFrame], release: str | None = None, stored: tuple[str, ...] = ()) -> None:
        """Make these rows current: all rows of each whole table, new rows of each growing one.

        ``stored`` names the tables whose rows were written for this ``release`` before.
        """
        if missing := {*self.whole, *self.growing} ^ {*tables, *stored}:
            raise ValueError(f"a release needs exactly its tables; differing: {sorted(missing)}")
        release = release or new_release()
        for name, rows in tables.items():
            self.store(release, name, rows)
        self.commit(release)

    def commit(self, release: str) -> None:
        line = self.spark.range(1).select(F.lit(release).alias("value"))
        line.coalesce(1).write.mode("append").text(self.manifest)

    def register(self, database: str = DEFAULT_DATABASE, hidden: Mapping[str, tuple[str, ...]] = MappingProxyType({})) -> None:
        """Name the tables in the catalog, without their ``hidden`` columns."""
        ensure_database(self.spark, database)
        for name in (*self.whole, *self.growing):
            left_out = ", ".join(("release", *hidden.get(name, ())))
            text = self.query(name).replace("EXCEPT (release)", f"EXCEPT ({left_out})", 1)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {text}")
