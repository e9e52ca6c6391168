"""Versioned tables with all-or-nothing publishing.

A warehouse is a folder.  Every write of a table goes to a fresh version folder
``tables/<name>/<version>``, which nobody reads until a manifest names it.
Manifests live in ``_log`` as numbered JSON files; the highest number is the
current state.  Publishing several tables together is one new manifest, so
readers see either all of a run's tables or none of them, and a failed run
leaves the previous versions in place.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources import fs

_LOG = "_log"
_HINT = "_latest"


class ConflictingCommit(RuntimeError):
    """Another job has published a table that this commit would replace."""


class Warehouse:
    """A folder of versioned tables plus its manifest log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen: dict[str, list[str]] = {}  # the folders of each table when last read

    # -- reading ---------------------------------------------------------
    def _log_numbers(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, f"{self.root}/{_LOG}"):
            if name.endswith(".json") and name[:-5].isdigit():
                out.append(int(name[:-5]))
        return sorted(out)

    def _latest_number(self) -> int:
        """The newest manifest number.

        A hint file names a recent number (it is written after each commit, so
        it is never ahead); the next numbers are probed from there.  The log
        folder is listed only when there is no hint yet.
        """
        hint = f"{self.root}/{_LOG}/{_HINT}"
        number = 0
        if fs.exists(self.spark, hint):
            text = fs.read_text(self.spark, hint).strip()
            number = int(text) if text.isdigit() else 0
        if number == 0:
            numbers = self._log_numbers()
            number = numbers[-1] if numbers else 0
        while fs.exists(self.spark, self._log_path(number + 1)):
            number += 1
        return number

    def manifest(self) -> dict:
        """The current manifest: ``{"number", "tables": {name: path}, "meta": {...}}``."""
        number = self._latest_number()
        if number == 0:
            return {"number": 0, "tables": {}, "meta": {}}
        return json.loads(fs.read_text(self.spark, self._log_path(number)))

    def tables(self) -> dict[str, str]:
        return dict(self.manifest()["tables"])

    def has(self, table: str) -> bool:
        return table in self.manifest()["tables"]

    def paths(self, table: str) -> list[str]:
        """The folders holding ``table``: one version folder, or one folder per bucket."""
        tables = self.manifest()["tables"]
        if table not in tables:
            raise KeyError(f"{table} is not published in {self.root}")
        self._seen[table] = _as_list(tables[table])
        return list(self._seen[table])

    def read(self, table: str) -> DataFrame:
        # Folders are read as they are; no partition columns are inferred from their names.
        return self.spark.read.option("recursiveFileLookup", "true").parquet(*self.paths(table))

    def meta(self) -> dict:
        return dict(self.manifest().get("meta", {}))

    # -- writing ---------------------------------------------------------
    def _log_path(self, number: int) -> str:
        return f"{self.root}/{_LOG}/{number:020d}.json"

    def stage(self, table: str, df: DataFrame, order_by: list[str] | None = None,
              sort_within: list[str] | None = None,
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new, not yet visible version of ``table`` and return its folder.

        ``order_by`` range-partitions and sorts the whole table, so part files
        come out in key order; ``sort_within`` only sorts inside each file, which
        is enough for min/max skipping on the key.
        """
        version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:10]}"
        path = f"{self.root}/tables/{table}/{version}"
        if order_by:
            df = df.orderBy(*order_by)
        elif sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def stage_buckets(self, table: str, df: DataFrame, bucket: str,
                      sort_within: list[str] | None = None) -> dict[int, str]:
        """Write ``df`` split by its integer column ``bucket``; returns {bucket: folder}.

        The bucket column itself lives only in the folder names.
        """
        path = self.stage(table, df, sort_within=sort_within, partition_by=[bucket])
        out = {}
        for name in fs.list_names(self.spark, path):
            if name.startswith(bucket + "="):
                out[int(name.split("=", 1)[1])] = f"{path}/{name}"
        return out

    def commit(self, staged: dict[str, str | list[str]], meta: dict | None = None) -> int:
        """Publish staged versions together; returns the new manifest number.

        Fails with ``ConflictingCommit`` when another job has published a table
        since this warehouse last read it: the new version would undo that job.
        """
        while True:
            current = self.manifest()
            for table in staged:
                now = _as_list(current["tables"].get(table, []))
                if self._seen.get(table, now) != now:
                    raise ConflictingCommit(f"{table} in {self.root} has changed since it was read")
            tables = {**current["tables"], **staged}
            merged_meta = _merge(current.get("meta", {}), meta or {})
            number = current["number"] + 1
            body = json.dumps({"number": number, "tables": tables, "meta": merged_meta},
                              sort_keys=True)
            if fs.write_text_once(self.spark, self._log_path(number), body):
                fs.write_text_replace(self.spark, f"{self.root}/{_LOG}/{_HINT}", str(number))
                self._seen.update({table: _as_list(paths) for table, paths in staged.items()})
                return number

    def publish(self, frames: dict[str, DataFrame], meta: dict | None = None,
                order_by: dict[str, list[str]] | None = None,
                sort_within: dict[str, list[str]] | None = None) -> int:
        """Stage every frame, then publish them in one manifest."""
        order_by = order_by or {}
        sort_within = sort_within or {}
        staged = {name: self.stage(name, df, order_by.get(name), sort_within.get(name))
                  for name, df in frames.items()}
        return self.commit(staged, meta)

    def fork(self, name: str | None = None) -> "Warehouse":
        """A new warehouse that starts from this one's current tables without copying them."""
        child = Warehouse(self.spark, f"{self.root}/forks/{name or uuid.uuid4().hex}")
        if child._latest_number() == 0:
            child.commit(self.tables(), {"forked_from": self.root})
        return child


def _as_list(paths: str | list[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _merge(old: dict, new: dict) -> dict:
    out = dict(old)
    for key, value in new.items():
        if isinstance(value, dict) and isinstance(out.get(key), dict):
            out[key] = _merge(out[key], value)
        else:
            out[key] = value
    return out
