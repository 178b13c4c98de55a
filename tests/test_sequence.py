"""Order along timelines with NULL times, NULL keys and one very long timeline; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from carelake.plans import cohorts

ENCOUNTER = "Id string, PATIENT string, START timestamp_ntz, STOP timestamp_ntz, TOTAL_CLAIM_COST decimal(10,2), ENCOUNTERCLASS string"


def test_stays_without_a_start_come_first(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(days=n)
    stays = [("b", "p", None, day(3)), ("a", "p", None, None), ("c", "p", day(20), day(22)), ("d", "p", day(90), day(91)), ("e", None, None, day(1))]
    encounters = spark.createDataFrame([(*s, None, "inpatient") for s in stays], ENCOUNTER)
    found = cohorts.readmissions(encounters)
    got = {r.CurrentEncounterId: (r.NextAdmissionDate, r.Is_30_Day_Readmission) for r in found.collect()}
    assert got == {"a": (None, "no"), "b": (day(20), "yes"), "c": (day(90), "no"), "d": (None, "no"), "e": (None, "no")}
    chains = {(r.first_encounter_id, r.last_encounter_id, r.stays) for r in cohorts.readmission_chains(found).collect()}
    assert chains == {("a", "a", 1), ("b", "c", 2), ("d", "d", 1), ("e", "e", 1)}
