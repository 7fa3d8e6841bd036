"""Pseudonyms in the extract for outside analysts. The secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from careloom import jobs
from careloom.plans.extract import with_pseudonyms, write_extract
from tests.test_plans import plan_text


@pytest.mark.parametrize("secret", ["made up", "ü" * 80])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    rows = [("v1", None, "Ä", 1), ("v2", "v1", "ä", 2), ("v2", "v3", "", None)]
    table = with_pseudonyms(spark.createDataFrame(rows, "carelog_id string, parent_id string, caregiver_id string, n int"), secret)

    def expected(kind, value):
        return value if value is None else hmac.new(secret.encode(), f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()

    assert sorted(map(tuple, table.collect()), key=repr) == sorted(
        [(expected("visit", a), expected("visit", b), expected("caregiver", c), n) for a, b, c, n in rows], key=repr)
    plan = plan_text(table).lower()
    assert secret not in plan and bytes(b ^ 0x36 for b in secret.encode()[:8]).hex() not in plan


def test_extract_keeps_joins_and_counts(spark, sf0001, tmp_path):
    visits, caregivers = jobs.model_carevisit(spark, sf0001), jobs.model_caregiver(spark, sf0001)
    out = write_extract(visits, caregivers, f"{tmp_path}/one", "made up")
    people = spark.read.parquet(f"{tmp_path}/one/model_caregiver")
    assert out.columns == visits.columns and not {"profile_id", "external_id"} & set(people.columns)

    def joined(v, c):
        c = c.select("caregiver_id", F.col("agency_id").alias("home"), "is_active")
        counts = v.join(c, "caregiver_id").groupBy("caregiver_id", "home", "agency_id", "is_active").agg(F.count("*").alias("n"), F.sum("comment_chars").alias("chars"))
        return sorted(((r.is_active, r.n, r.chars, r.home == r.agency_id) for r in counts.collect()), key=repr)

    assert joined(out, people) == joined(visits, caregivers)
    known = {r[0] for r in visits.select("carelog_id").collect()}
    assert not known & {r[0] for r in out.select("carelog_id").collect()}
    again = write_extract(visits, caregivers, f"{tmp_path}/two", "made up")
    other = write_extract(visits, caregivers, f"{tmp_path}/three")
    assert again.exceptAll(out).isEmpty() and other.join(out, "carelog_id").isEmpty()
