"""Stored tables that keep their earlier state until a new one is complete.

Rows lie in Parquet folders, one for each write, partitioned by one column:

    <root>/commit=<id>/<partition>=<value>/*.parquet
    <root>/_versions/<number>.json

A version is a small file that names the folders of each partition.  It is
written last, so a run that stops midway leaves the previous version in force,
and a merge rewrites the partitions that it changes and no others.  Readers can
open any version that has not expired.  Two writers must not change one table at
the same time: the second one to finish fails.

Partition values are days, numbers or NULL.  Expiry closes versions and deletes
the folders that only they used, as far as this process wrote them; ``leftovers``
names the others, for the clean-up rule of the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Folders and version files that this process wrote and may therefore delete.
_written_here: set[str] = set()


class StoredTable:
    """A versioned Parquet table at ``root``, whole or partitioned by the column ``partition``."""

    def __init__(self, spark: SparkSession, root: str, partition: str | None = None):
        self.spark, self.root, self.partition = spark, root.rstrip("/"), partition

    # --- versions -----------------------------------------------------------------

    def versions(self) -> list[int]:
        """The numbers of the versions that can be read, oldest first."""
        names = self._names("_versions")
        closed = {name.split(".")[0] for name in names if name.endswith(".expired")}
        return sorted(int(name.split(".")[0]) for name in names
                      if name.endswith(".json") and name.split(".")[0] not in closed)

    def version(self, number: int | None = None) -> dict | None:
        """What a version holds (the newest by default): number, schema, folders of each partition, notes."""
        found = self.versions()
        if not found or (number is not None and number not in found):
            return None
        path, fs = self._path(f"_versions/{number or found[-1]:08d}.json")
        stream = fs.open(path)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return json.loads(text)

    def notes(self) -> dict:
        """Notes stored with the newest version."""
        newest = self.version()
        return newest["notes"] if newest else {}

    # --- reading ------------------------------------------------------------------

    def read(self, version: int | None = None, values: Iterable | None = None) -> DataFrame | None:
        """The rows of a version, of the named partitions only if ``values`` is given; None if there is no version."""
        stored = self.version(version)
        if stored is None:
            return None
        names = None if values is None else {self._name(v) for v in values}
        return self._rows(stored, {n: f for n, f in stored["parts"].items() if names is None or n in names})

    def changed_since(self, version: int | None) -> list:
        """Partition values whose files differ between ``version`` and the newest one (all if it is not there)."""
        newest, old = self.version(), self.version(version) if version else None
        parts, before = (newest or {"parts": {}})["parts"], (old or {"parts": {}})["parts"]
        return [self._value(n) for n in sorted(parts.keys() | before.keys()) if parts.get(n) != before.get(n)]

    def added_since(self, version: int | None) -> DataFrame:
        """Rows in folders that ``version`` did not have: all new rows, and old ones of rewritten partitions."""
        newest, old = self.version(), self.version(version) if version else None
        before = old["parts"] if old else {}
        new = {n: [f for f in folders if f not in before.get(n, [])] for n, folders in newest["parts"].items()}
        return self._rows(newest, {n: folders for n, folders in new.items() if folders})

    # --- writing ------------------------------------------------------------------

    def replace(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Store ``rows`` as the whole table."""
        folder, names = self._write(rows)
        self._commit(rows.schema, {n: [folder] for n in names}, notes or {})

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame], notes: dict | None = None) -> list:
        """Fold ``batch`` into the partitions that it touches: ``combine`` gets their stored and new rows in one frame."""
        values = self._values_in(batch)
        if not values and self.versions() and not notes:
            return []
        stored = self.read(values=values)
        both = batch if stored is None else stored.unionByName(batch)
        return self.rewrite(values, combine(both), notes)

    def rewrite(self, values: Iterable, rows: DataFrame, notes: dict | None = None) -> list:
        """Replace the named partitions by ``rows`` and return those that changed.

        A partition whose rows stay the same keeps its files.  Without any change,
        in rows or notes, no version is added.
        """
        stored = self.version() or {"parts": {}, "notes": {}}
        parts = dict(stored["parts"])
        folder, names = self._write(rows)
        asked = {self._name(v) for v in values}
        if not asked >= set(names):
            raise ValueError(f"rows outside the partitions to rewrite: {sorted(set(names) - asked)[:5]}")
        same = self._same_parts(stored, {n: [folder] for n in names if n in parts}, rows.schema)
        changed = sorted(n for n in asked - same if n in names or n in parts)
        for name in changed:
            parts.pop(name, None)
            if name in names:
                parts[name] = [folder]
        self._delete([f"{folder}/{name}" for name in same])
        notes = stored["notes"] | (notes or {})
        if changed or notes != stored["notes"] or "schema" not in stored:
            self._commit(rows.schema, parts, notes)
        return [self._value(name) for name in changed]

    def append_new(self, rows: DataFrame, keys: list[str], notes: dict | None = None) -> None:
        """Add the rows whose ``keys`` are not stored yet; equal keys must lie in the same partition."""
        stored = self.version() or {"parts": {}, "notes": {}}
        values = self._values_in(rows)
        if not values and "schema" in stored and not notes:
            return
        rows, known = rows.dropDuplicates(keys), self.read(values=values)
        if known is not None:
            rows = rows.join(known.select(*keys), keys, "left_anti").select(*rows.columns)
        folder, names = self._write(rows)
        parts = stored["parts"] | {n: [*stored["parts"].get(n, []), folder] for n in names}
        notes = stored["notes"] | (notes or {})
        if names or notes != stored["notes"] or "schema" not in stored:
            self._commit(rows.schema, parts, notes)

    # --- expiry -------------------------------------------------------------------

    def expire(self, keep: Iterable[int] | None = None) -> None:
        """Close all versions but ``keep`` (the newest one is always kept) and delete what only they used."""
        found = self.versions()
        kept = set(found[-1:]) | set(keep or ())
        closing = [n for n in found if n not in kept]
        unused = {f for n in closing for f in self._folders(n)} - {f for n in found if n in kept for f in self._folders(n)}
        for number in closing:
            path, fs = self._path(f"_versions/{number:08d}.expired")
            fs.create(path, True).close()
            _written_here.add(path.toString())
        self._delete([*unused, *[f"_versions/{n:08d}.json" for n in closing]])

    def leftovers(self) -> list[str]:
        """Folders that no open version uses: of expired versions and of runs that stopped midway."""
        used = {f for n in self.versions() for f in self._folders(n)}
        folders = []
        for commit in self._names(""):
            if commit.startswith("commit="):
                parts = [f"{commit}/{n}" for n in self._names(commit) if "=" in n] if self.partition else [f"{commit}/"]
                folders += [f"{self.root}/{f}".rstrip("/") for f in parts if f not in used]
        return sorted(folders)

    # --- files --------------------------------------------------------------------

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}".rstrip("/"))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path, fs = self._path(folder)
        return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def _delete(self, names: list[str]) -> None:
        for name in names:
            path, fs = self._path(name)
            made = {path.toString(), path.getParent().toString()} & _written_here
            if made:
                fs.delete(path, True)

    def _folders(self, number: int) -> set[str]:
        return {f"{folder}/{name}" for name, folders in self.version(number)["parts"].items() for folder in folders}

    def _name(self, value) -> str:
        return f"{self.partition}={NULL_PARTITION if value is None else value}" if self.partition else ""

    def _value(self, name: str) -> str | None:
        value = name.partition("=")[2]
        return None if value == NULL_PARTITION else value

    def _values_in(self, rows: DataFrame) -> list:
        """The partitions that ``rows`` fall into: one value for each day or bucket."""
        return [row[0] for row in rows.select(self.partition).distinct().collect()] if self.partition else [None]

    def _rows(self, stored: dict, parts: dict[str, list[str]]) -> DataFrame:
        schema = StructType.fromJson(stored["schema"])
        paths = [f"{self.root}/{folder}/{name}".rstrip("/") for name, folders in parts.items() for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
                .select(*schema.names))

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write ``rows`` to a new folder; return it with the names of its partitions."""
        folder = f"commit=c{uuid.uuid4().hex}"
        _written_here.add(self._path(folder)[0].toString())
        if self.partition is None:
            rows.write.parquet(f"{self.root}/{folder}")
            return folder, [""]
        # Rebalancing gathers each partition's rows into few files, and splits large ones over several tasks.
        (rows.hint("rebalance", F.col(self.partition)).write.partitionBy(self.partition)
         .parquet(f"{self.root}/{folder}"))
        return folder, [name for name in self._names(folder) if name.startswith(f"{self.partition}=")]

    def _same_parts(self, stored: dict, new: dict[str, list[str]], schema: StructType) -> set[str]:
        """Names of the partitions in ``new`` that hold the same rows as the stored ones."""
        if not new or stored["schema"]["fields"] != schema.jsonValue()["fields"]:
            return set()
        sides = [(self._rows(stored, {n: stored["parts"][n] for n in new}), 1), (self._rows(stored, new), -1)]
        hashes = [rows.select(F.col(self.partition).alias("part") if self.partition else F.lit(None).alias("part"),
                              F.xxhash64(*rows.columns).cast("decimal(38,0)").alias("hash"), F.lit(sign).alias("sign"))
                  for rows, sign in sides]
        equal = (reduce(DataFrame.unionByName, hashes).groupBy("part")
                 .agg(F.sum("sign").alias("rows"), F.sum(F.col("sign") * F.col("hash")).alias("sum"),
                      F.bit_xor(F.col("hash").cast("long")).alias("xor"))
                 .where("rows = 0 and sum = 0 and xor = 0"))
        return {self._name(row["part"]) for row in equal.select("part").collect()}

    def _commit(self, schema: StructType, parts: dict[str, list[str]], notes: dict) -> None:
        numbers = [int(name.split(".")[0]) for name in self._names("_versions") if name[0] != "."]
        number = max(numbers, default=0) + 1
        fields = [f for f in schema.jsonValue()["fields"]]
        text = json.dumps({"number": number, "schema": {"type": "struct", "fields": fields}, "parts": parts,
                           "notes": notes})
        draft, fs = self._path(f"_versions/.{uuid.uuid4().hex}")
        final, _ = self._path(f"_versions/{number:08d}.json")
        stream = fs.create(draft, False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.root}: version {number} was written by another run")
        _written_here.add(final.toString())
