"""The clustered visit write lets both kinds of range reads skip most files."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq

from careloom import jobs
from careloom.plans.refresh import clustered_carevisit_write


def test_both_kinds_of_range_reads_skip_most_files(spark, sf001, tmp_path):
    path = str(tmp_path / "visits")
    visits = jobs.model_carevisit(spark, sf001)
    back = clustered_carevisit_write(visits, path, files=36)
    assert back.columns == visits.columns and back.count() == visits.count()
    assert back.exceptAll(visits).count() == 0
    files = [pq.read_table(f, columns=["caregiver_id", "start_at", "in_at"]).to_pandas()
             for f in glob.glob(os.path.join(path, "*.parquet"))]
    files = [f for f in files if len(f)]
    assert len(files) >= 30
    for f in files:
        keys = [(c, s.value) for c, s in zip(f.caregiver_id, f.start_at) if s is not None and s == s]
        assert keys == sorted(keys)

    every = visits.toPandas()
    opened = [sum(f.caregiver_id.min() <= c <= f.caregiver_id.max() for f in files) for c in every.caregiver_id.unique()]
    assert sum(opened) / len(opened) < len(files) / 3
    weeks = every.in_at.dropna().dt.floor("7D").unique()
    opened = [sum(f.in_at.min() < w + (every.in_at.max() - every.in_at.min()) / 26 and f.in_at.max() >= w for f in files) for w in weeks]
    assert sum(opened) / len(opened) < len(files) / 3
