"""Tables that change together, rewriting only what a change touches.

Parquet has no ``MERGE``, and Spark can't overwrite a path it is reading. So a table is cut into
buckets by a hash of its key, and each bucket is a folder that is never changed. A state is one
small file that names the bucket folders of every table. A change writes new folders for the
buckets it touches and takes the others over; it counts once the next state file exists. Several
tables changed within ``StateLog.together`` share one state file, so readers see all of a run's
changes or none, and a run that stops at any point leaves every table as it was.

Each bucket's figures are kept with it: rows, repeated and missing keys, and the greatest load
stamp. Key tests, row counts and high-water marks of whole tables add up from them without a scan.

One writer is assumed; a second one fails when it tries to publish the same state.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lectern.session import materialise
from lectern.sources import storage

ROWS_PER_BUCKET = 1_000_000
# Keys up to this number are sent to the bucket files instead of moving those (about 5 MB).
FEW_KEYS = 100_000
# A reader that hasn't finished after so long no longer keeps its state.
LONGEST_READ = dt.timedelta(days=1)


class StateLog:
    """The states of a group of tables, newest last."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staged: dict | None = None
        # Folders and files written through this object, which it may remove again.
        self.made: set[str] = set()

    def _file(self, number: int) -> str:
        return f"{self.path}/{number:08d}.json"

    def numbers(self) -> list[int]:
        return [int(name[:-5]) for name in storage.list_names(self.spark, self.path) if name.endswith(".json")]

    def state(self, number: int) -> dict | None:
        """One state; None if its file was cut off by a stop, as if it had never been published."""
        try:
            return json.loads(storage.read_text(self.spark, self._file(number)))
        except json.JSONDecodeError:
            return None

    def states(self) -> dict[int, dict]:
        """All states that can still be read, by number."""
        found = {n: s for n in self.numbers() if (s := self.state(n)) is not None}
        oldest = max((s.get("oldest", 0) for s in found.values()), default=0)
        return {n: s for n, s in found.items() if n >= oldest}

    def current(self) -> dict:
        """The state being prepared within ``together``, else the newest one."""
        if self.staged is not None:
            return self.staged
        for number in reversed(self.numbers()):
            state = self.state(number)
            if state is not None:
                return state
        return {"tables": {}, "notes": {}}

    def publish(self, state: dict) -> None:
        number = max(self.numbers(), default=0) + 1
        storage.write_new_text(self.spark, self._file(number), json.dumps(state))
        self.made.add(self._file(number))

    @contextmanager
    def together(self) -> Iterator[dict]:
        """Publish all changes made inside as one state, or none if anything fails."""
        if self.staged is not None:  # part of a larger change
            yield self.staged
            return
        before, made = self.current(), set(self.made)
        self.staged = {**before, "tables": dict(before["tables"]), "notes": dict(before["notes"])}
        try:
            yield self.staged
            staged, self.staged = self.staged, None
            self.publish(staged)
        except BaseException:
            for folder in self.made - made:
                storage.remove(self.spark, folder)
            self.made = made
            raise
        finally:
            self.staged = None

    @contextmanager
    def reading(self, number: int) -> Iterator[dict]:
        """A state that no clean-up removes while it is being read."""
        mark = f"{self.path}/readers/{number:08d}-{int(dt.datetime.now().timestamp())}-{uuid.uuid4().hex[:8]}"
        storage.write_new_text(self.spark, mark, "")
        try:
            if number not in (known := self.states()):
                raise KeyError(f"state {number} was removed")
            yield known[number]
        finally:
            storage.remove(self.spark, mark)

    def being_read(self) -> set[int]:
        since = (dt.datetime.now() - LONGEST_READ).timestamp()
        marks = [name.split("-") for name in storage.list_names(self.spark, f"{self.path}/readers") if name.count("-") == 2]
        return {int(number) for number, began, _ in marks if int(began) >= since}

    def remove_before(self, oldest: int) -> list[str]:
        """Give up the states before number ``oldest`` and free what only they used.

        A state being read, and those after it, stay for now. Files that this object wrote are
        removed. Others, left by earlier runs, are out of use from here on; they are returned, for
        whoever looks after the storage.
        """
        oldest = min([oldest, *self.being_read()])
        states = self.states()
        if not states or min(states) >= oldest:
            return []
        used = {part["path"] for n, s in states.items() if n >= oldest for t in s["tables"].values() for part in t["parts"].values()}
        gone = {part["path"] for n, s in states.items() if n < oldest for t in s["tables"].values() for part in t["parts"].values()} - used
        self.publish({**self.current(), "oldest": oldest})
        unused = sorted(gone | {self._file(n) for n in states if n < oldest})
        left = []
        for path in unused:
            if path in self.made:
                storage.remove(self.spark, path)
                self.made.discard(path)
            else:
                left.append(path)
        for folder in [f for f in self.made if not f.endswith(".json") and "/bucket=" not in f]:
            if not any(path.startswith(f"{folder}/") for path in self.made):
                storage.remove(self.spark, folder)
                self.made.discard(folder)
        if left:
            logging.getLogger(__name__).warning("%d files and folders of earlier runs are no longer used", len(left))
        return left


class VersionedTable:
    """One table of a ``StateLog``.

    ``seed`` is its content before its first state here, e.g. an existing table to be upserted,
    read in place instead of copied. ``mark`` names a column whose greatest value is kept with
    each bucket. ``stamp`` names a column with one value for the whole table: it is kept in the
    state, so a new stamp rewrites nothing. ``extra`` columns are stored but not part of ``read``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str | None = None,
                 log: StateLog | None = None, seed: DataFrame | None = None, mark: str | None = None,
                 stamp: str | None = None, extra: tuple[StructField, ...] = (), rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.name = self.path.rsplit("/", 1)[-1]
        self.key, self.seed, self.mark, self.stamp = key, seed, mark, stamp
        self.log = log or StateLog(spark, f"{self.path}/states")
        self.stored = StructType([*(f for f in schema.fields if f.name != stamp), *extra])
        self.extra = [f.name for f in extra]
        self.rows_per_bucket = rows_per_bucket

    def entry(self) -> dict | None:
        """What the current state says about the table."""
        return self.log.current()["tables"].get(self.name)

    def exists(self) -> bool:
        return self.entry() is not None

    def version(self) -> str | None:
        """Changes whenever rows change; the same for equal content taken over from state to state."""
        return (self.entry() or {}).get("version")

    def figures(self, state: dict | None = None) -> dict:
        """Rows, repeated and missing keys, and the greatest mark, added up over the buckets."""
        parts = (state or self.log.current())["tables"][self.name]["parts"].values()
        return {**{name: sum(p[name] for p in parts) for name in ("rows", "repeated", "missing")},
                "mark": max((p["mark"] for p in parts if p["mark"]), default=None)}

    def high_water_mark(self) -> dt.datetime | None:
        """The greatest value of the ``mark`` column, read from the state; from the seed before the
        first one."""
        if self.exists():
            mark = self.figures()["mark"]
            return dt.datetime.fromisoformat(mark) if mark else None
        return None if self.seed is None else self.seed.agg(F.max(self.mark)).first()[0]

    def _bucket(self, buckets: int) -> Column:
        return (F.pmod(F.xxhash64(self.key), F.lit(buckets)) if self.key else F.lit(0)).cast("int")

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*[(df[f.name] if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in self.stored.fields])

    def _scan(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(*(p["path"] for p in parts))

    def _start(self) -> DataFrame:
        return self._conformed(self.seed) if self.seed is not None else self._scan([])

    def read(self, state: dict | None = None) -> DataFrame:
        """The table in the current state, or in a given one."""
        entry = (state or self.log.current())["tables"].get(self.name)
        if entry is None:
            rows = self.seed if self.seed is not None else self.spark.createDataFrame([], self.schema)
            return rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        rows = self._scan(list(entry["parts"].values()))
        return rows.select(*[F.lit(entry["stamp"]).cast(f.dataType).alias(f.name) if f.name == self.stamp else F.col(f.name)
                             for f in self.schema.fields])

    def matching(self, keys: DataFrame) -> DataFrame:
        """Stored rows (extra columns included) whose key is in ``keys``, reading only their buckets."""
        entry = self.entry()
        rows = self._start() if entry is None else self._scan(self._touched(entry, keys))
        return rows.join(few(keys.select(self.key).distinct()), self.key, "left_semi")

    def _touched(self, entry: dict, keys: DataFrame) -> list[dict]:
        return [entry["parts"][b] for b in self._buckets_of(entry, keys) if b in entry["parts"]]

    def _buckets_of(self, entry: dict, keys: DataFrame) -> list[str]:
        # At most one row per bucket.
        return [str(r["b"]) for r in keys.select(self._bucket(entry["buckets"]).alias("b")).distinct().collect()]

    def _write(self, rows: DataFrame, buckets: int) -> dict[str, dict]:
        """Write rows as new bucket folders and return these with their figures."""
        folder = f"{self.path}/{uuid.uuid4().hex[:16]}"
        self.log.made.add(folder)
        (rows.withColumn("bucket", self._bucket(buckets)).repartition(buckets, "bucket")
         .write.partitionBy("bucket").parquet(folder))
        stored = self.spark.read.schema(StructType([*self.stored.fields, StructField("bucket", IntegerType())])).parquet(folder)
        key = F.col(self.key) if self.key else F.lit("")
        mark = F.max(self.mark) if self.mark else F.lit(None)
        per_key = stored.groupBy("bucket", key.alias("key")).agg(F.count(F.lit(1)).alias("n"), mark.cast("string").alias("mark"))
        figures = per_key.groupBy("bucket").agg(
            F.sum("n").alias("rows"), F.count_if(F.col("key").isNotNull() & (F.col("n") > 1)).alias("repeated"),
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("missing"), F.max("mark").alias("mark"))
        parts = {}
        for r in figures.collect():
            path = f"{folder}/bucket={r['bucket']}"
            self.log.made.add(path)
            parts[str(r["bucket"])] = {"path": path, **{c: r[c] for c in ("rows", "repeated", "missing", "mark")}}
        return parts

    def _put(self, buckets: int, parts: dict[str, dict], version: str, stamp, source: str | None) -> None:
        with self.log.together() as state:
            state["tables"][self.name] = {"buckets": buckets, "parts": parts, "version": version, "source": source,
                                          "stamp": stamp.isoformat() if stamp else None}

    def write(self, df: DataFrame, stamp: dt.datetime | None = None, source: str | None = None) -> None:
        """Replace the whole table. The number of buckets follows the number of rows.

        ``source`` notes which version of another table this one was made from.
        """
        rows = self._conformed(df)
        buckets = -(-rows.count() // self.rows_per_bucket) or 1 if self.key else 1
        with self.log.together():
            self._put(buckets, self._write(rows, buckets), uuid.uuid4().hex, stamp, source)

    def replace(self, keys: DataFrame, rows: DataFrame, stamp: dt.datetime | None = None, source: str | None = None) -> None:
        """Remove all rows with one of ``keys`` and add ``rows``, rewriting only the buckets of both."""
        entry = self.entry()
        if entry is None:
            kept = self._start().join(keys.select(self.key).distinct(), self.key, "left_anti")
            return self.write(kept.unionByName(self._conformed(rows)), stamp, source)
        same, rows = keys is rows, materialise(self._conformed(rows))
        keys = rows if same else keys
        touched = self._buckets_of(entry, keys.select(self.key).unionByName(rows.select(self.key)))
        parts = {b: p for b, p in entry["parts"].items() if b not in touched}
        with self.log.together():
            version = entry["version"]
            if touched:
                old = self._scan([entry["parts"][b] for b in touched if b in entry["parts"]])
                kept = old.join(few(keys.select(self.key).distinct()), self.key, "left_anti")
                parts |= self._write(kept.unionByName(rows), entry["buckets"])
                version = uuid.uuid4().hex
            self._put(entry["buckets"], parts, version, stamp, source)
            if sum(p["rows"] for p in parts.values()) > 2 * self.rows_per_bucket * entry["buckets"]:
                # Buckets have outgrown their size: deal all rows anew, to more of them.
                self.write(self._scan(list(parts.values())), stamp, source)
        return None

    def upsert(self, rows: DataFrame, stamp: dt.datetime | None = None, source: str | None = None) -> None:
        """Matched rows are replaced whole, new ones inserted, the rest kept. ``rows`` hold each key once."""
        self.replace(rows, rows, stamp, source)


def few(keys: DataFrame) -> DataFrame:
    """``keys``, cheap to read, to be sent to the other side of a join if they are few, as counted here."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys
