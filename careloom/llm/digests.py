"""SHA-256 of long joined lists, read as a stream instead of being put together first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_sha256(rows: DataFrame, keys: Sequence[str], value: str, separator: str) -> DataFrame:
    """Each group's `keys` and the `sha256` of its `value` texts joined by `separator`.

    A group's rows must lie in one partition, next to each other and in order. They are hashed
    as they pass, so a group of any size takes the memory of one batch.
    """
    schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField("sha256", T.StringType())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(done: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip([*keys, "sha256"], row)) for row in done], out)

        current, state, done, out = None, None, [], None
        for batch in batches:
            out = out or pa.schema([*(batch.schema.field(k) for k in keys), pa.field("sha256", pa.string())])
            for *key, text in zip(*(batch.column(c).to_pylist() for c in [*keys, value])):
                if key == current:
                    state.update(separator.encode())
                else:
                    if state:
                        done.append([*current, state.hexdigest()])
                    current, state = key, hashlib.sha256()
                state.update(text.encode())
            if len(done) >= 10_000:
                yield pack(done)
                done = []
        if state:
            yield pack([*done, [*current, state.hexdigest()]])

    return rows.select(*keys, value).mapInArrow(hashed, schema)
