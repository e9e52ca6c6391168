"""SHA-256 of texts that are too many to hold in one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def joined_digests(rows: DataFrame, separator: str) -> DataFrame:
    """(key, sha256): the digest of each key's ``part`` texts, joined by ``separator``, in the order of the rows.

    ``rows`` (key, part) must have each key's rows together, in one partition.
    They are read as a stream, so a key may have any number of them.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for batch in batches:
            done = []
            for key, part in zip(batch["key"], batch["part"]):
                if state is not None and key == last:
                    state.update(separator.encode())
                else:
                    if state is not None:
                        done.append((last, state.hexdigest()))
                    last, state = key, hashlib.sha256()
                state.update(part.encode())
            yield pd.DataFrame(done, columns=["key", "sha256"])
        if state is not None:
            yield pd.DataFrame([(last, state.hexdigest())], columns=["key", "sha256"])

    key = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(digest, f"key {key}, sha256 string")
