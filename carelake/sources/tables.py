"""Declared columns of the four record tables and readers for stored tables.

The column lists, types and widths are those of the records system's export
format (patients, encounters, conditions, medications).  They drive the CSV
header check, the typed loads and the type check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # string, date, timestamp, decimal, int
    width: int | None = None  # string length limit
    precision: int | None = None
    scale: int | None = None
    key: bool = False  # must be non-NULL

    @property
    def spark_type(self) -> str:
        if self.kind == "string":
            return "string"
        if self.kind == "date":
            return "date"
        if self.kind == "timestamp":
            return "timestamp_ntz"
        if self.kind == "int":
            return "int"
        return f"decimal({self.precision},{self.scale})"


def _s(name: str, width: int, key: bool = False) -> Column:
    return Column(name, "string", width=width, key=key)


def _d(name: str) -> Column:
    return Column(name, "date")


def _t(name: str) -> Column:
    return Column(name, "timestamp")


def _n(name: str, precision: int, scale: int) -> Column:
    return Column(name, "decimal", precision=precision, scale=scale)


# Export column order, types and widths of the four record tables.
PATIENTS = (
    _s("Id", 50, key=True), _d("BIRTHDATE"), _d("DEATHDATE"),
    _s("SSN", 20), _s("DRIVERS", 20), _s("PASSPORT", 20), _s("PREFIX", 20),
    _s("FIRST", 100), _s("MIDDLE", 100), _s("LAST", 100), _s("SUFFIX", 20),
    _s("MAIDEN", 100), _s("MARITAL", 1), _s("RACE", 50), _s("ETHNICITY", 50),
    _s("GENDER", 1), _s("BIRTHPLACE", 100), _s("ADDRESS", 255), _s("CITY", 100),
    _s("STATE", 100), _s("COUNTY", 100), _s("FIPS", 20), _s("ZIP", 20),
    _n("LAT", 9, 6), _n("LON", 9, 6),
    _n("HEALTHCARE_EXPENSES", 12, 2), _n("HEALTHCARE_COVERAGE", 12, 2), _n("INCOME", 12, 2),
)

ENCOUNTERS = (
    _s("Id", 50, key=True), _t("START"), _t("STOP"), _s("PATIENT", 50),
    _s("ORGANIZATION", 50), _s("PROVIDER", 50), _s("PAYER", 50),
    _s("ENCOUNTERCLASS", 50), _s("CODE", 50), _s("DESCRIPTION", 1000),
    _n("BASE_ENCOUNTER_COST", 10, 2), _n("TOTAL_CLAIM_COST", 10, 2), _n("PAYER_COVERAGE", 10, 2),
    _s("REASONCODE", 50), _s("REASONDESCRIPTION", 1000),
)

CONDITIONS = (
    _d("START"), _d("STOP"), _s("PATIENT", 50), _s("ENCOUNTER", 50),
    _s("CODE", 50), _s("DESCRIPTION", 1000),
)

MEDICATIONS = (
    _t("START"), _t("STOP"), _s("PATIENT", 50), _s("ENCOUNTER", 50),
    _s("CODE", 50), _s("DESCRIPTION", 1000),
    _n("BASE_COST", 10, 2), _n("PAYER_COVERAGE", 10, 2), Column("DISPENSES", "int"),
    _n("TOTALCOST", 10, 2), _s("REASONCODE", 50), _s("REASONDESCRIPTION", 1000),
)

RECORD_TABLES: dict[str, tuple[Column, ...]] = {
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "conditions": CONDITIONS,
    "medications": MEDICATIONS,
}

# Every table a full refresh copies into the catalog.
ALL_INPUT_TABLES = (
    "patients", "encounters", "conditions", "medications", "vital_signs",
    "alert_events", "delivery_log", "csv_landing", "dx_codes", "care_routes",
)


def column_names(table: str) -> list[str]:
    return [c.name for c in RECORD_TABLES[table]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder, each read at most once per job."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
