"""Small visits, made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from careloom.operators.chains import chain_heads
from careloom.plans import marts as M
from careloom.schemas import MODEL_CAREVISIT_SCHEMA


def _visits(spark, rows):
    """Rows of visit, caregiver, agency, parent, clock-in, minutes worked and note length."""
    return spark.createDataFrame([
        (visit, caregiver, agency, "f", parent, start, start, start, None if start is None else start + dt.timedelta(minutes=minutes),
         "gps", "gps", "Completed", False, chars) for visit, caregiver, agency, parent, start, minutes, chars in rows],
        MODEL_CAREVISIT_SCHEMA)


def _rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


MONDAY = dt.datetime(2024, 1, 8, 8)


def test_chain_heads_of_lines_branches_and_circles(spark):
    line = [(f"n{i:03d}", f"n{i - 1:03d}") for i in range(1, 40)]
    circle = [(f"c{i}", f"c{(i + 1) % 5}") for i in range(5)]
    tail = [("a1", "a2"), ("a2", "a3"), ("a3", "c3")]
    rows = line + [("twig", "n020"), ("self", "self"), ("x", "gone")] + circle + tail
    heads = {row.node: row.head for row in chain_heads(spark.createDataFrame(rows, "node string, parent string")).collect()}
    assert heads == {node: "n000" for node, _ in line} | {"twig": "n000", "self": "self", "x": "gone"} | {
        node: "c0" for node, _ in circle + tail}
    assert chain_heads(spark.createDataFrame([], "node string, parent string")).count() == 0


def test_agency_documentation(spark):
    visits = _visits(spark, [("v1", "A", "g", None, MONDAY, 60, 200), ("v2", "B", "g", None, MONDAY, -5, 101),
                             ("v3", "B", None, None, None, 0, 300)])
    assert _rows(M.agency_documentation(visits)) == [("g", 2, 1, 150.5, 0.5), (None, 0, 0, None, None)]
