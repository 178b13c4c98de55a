"""Linking patient records that share an identity document into likely-same-person groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.operators.versions import current_patients
from carelake.store import keep

IDENTITY_COLUMNS = ("SSN", "DRIVERS", "PASSPORT")


def identity_groups(patients: DataFrame, columns: tuple[str, ...] = IDENTITY_COLUMNS) -> DataFrame:
    """Per record: the smallest Id of its group and the group size.

    Two records link when they hold the same non-empty document number in
    the same column (trimmed, ignoring case); linking is transitive.
    """
    people = current_patients(patients, *columns).select("Id", *columns)
    links = None
    for c in columns:
        v = F.lower(F.trim(F.col(c)))
        # A document number is a node of its own; "~" sorts it after every record Id.
        m = people.where(v.isNotNull() & (v != "")).select("Id", F.concat(F.lit(f"~{c}:"), v).alias("number"))
        links = m if links is None else links.unionByName(m)
    found = keep(connected_components(links), "identity")
    labels = (
        people.select("Id").join(found.withColumnRenamed("node", "Id"), "Id", "left")
        .select("Id", F.coalesce("label", "Id").alias("group_id"))
    )
    sizes = keep(labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "identity")
    return labels.join(sizes, "group_id").select("Id", "group_id", "group_size")
