"""A copy of the model for outside analysts, with pseudonyms instead of ids."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The id columns of the model and the kind of id that each holds.
KINDS = {"carelog_id": "visit", "parent_id": "visit", "caregiver_id": "caregiver", "agency_id": "agency",
         "franchisor_id": "franchisor", "locations_id": "location"}
_BLOCK = 64


def with_pseudonyms(table: DataFrame, secret: str) -> DataFrame:
    """`table` with each id of KINDS replaced by the HMAC-SHA-256 of its kind and text under `secret`.

    NULL stays NULL. The keys reach the tasks as the result of a subquery, so that neither query
    plans nor event logs show them. Rows are dealt and ordered by pseudonyms, as their old order
    could give the ids away.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    keys = table.sparkSession.createDataFrame(
        [(bytearray(b ^ 0x36 for b in key), bytearray(b ^ 0x5C for b in key))], "inner binary, outer binary")
    inner, outer = keys.select("inner").scalar(), keys.select("outer").scalar()

    def pseudonym(column: str) -> Column:
        message = F.concat(F.lit(f"{KINDS[column]}:"), F.col(column)).cast("binary")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    ids = [c for c in table.columns if c in KINDS]
    replaced = table.select([pseudonym(c).alias(c) if c in ids else F.col(c) for c in table.columns])
    return replaced.repartition(ids[0]).sortWithinPartitions(ids[0])


def write_extract(visits: DataFrame, caregivers: DataFrame, folder: str, secret: str | None = None) -> DataFrame:
    """Write both model tables with pseudonyms below `folder`; returns the visits read back.

    Caregivers go without their profile and payroll ids. Extracts made with the same `secret`
    join with each other. Without one, a random secret is used once and forgotten.
    """
    secret = secret or secrets.token_hex(32)
    tables = {"model_caregiver": caregivers.drop("profile_id", "external_id"), "model_carevisit": visits}
    for name, table in tables.items():
        with_pseudonyms(table, secret).write.parquet(f"{folder}/{name}")
    return visits.sparkSession.read.parquet(f"{folder}/model_carevisit")
