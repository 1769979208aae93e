"""Storage layout of the warehouse.

* ``staging_raw`` — landed documents, partitioned by ``date`` and feed.
* ``raw_quarantine`` — chunks refused at landing, partitioned by ``load_date``.
* ``landing_index`` — for every chunk ever seen, without its body: the input file
  it stands in, what the body holds and a fingerprint of it. A run reads
  only the bodies of new and changed files.
* ``landing_runs`` — per feed-day, its chunks and the runs that landed it.
* ``fetched_readings`` — every reading of every good fetch, superseded ones
  included, with the reason where a record could not be read.
* ``landed_chunks`` and ``fetch_register`` — for streaming landing: every
  chunk received so far (appended once per ``doc_id``) and one row per fetch.
* ``first_fetches`` — per load day when its first useful fetch was made.
* ``failed_fetches`` and ``current_availability`` — for the live map: fetches known
  to have failed, and the current reading of every station.
* ``consolidate_city``, ``consolidate_station``,
  ``consolidate_station_statement`` — daily histories partitioned by
  ``created_date``; a run rewrites only the partition of its day.
* ``dim_city``, ``dim_station``, ``fact_station_statement`` — the current star.

All tables are plain Parquet under one root folder, which should live on
storage shared by the whole cluster.

Every part of a table (a day, a feed's day, a whole star table) can be stored in several
*slots*. ``catalogue`` tells which slot of each part is current. A write fills a
slot that is not in use, and one new catalogue file then makes everything written
since the last one current. So a job that stops or is refused leaves all tables as they were.
Slots that neither the current state nor the one kept by the last rebuild needs are filled again,
so a part never has more than four.
"""

from __future__ import annotations

import copy
import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch import schemas

HISTORIES = {
    "consolidate_city": schemas.CITY_HISTORY,
    "consolidate_station": schemas.STATION_HISTORY,
    "consolidate_station_statement": schemas.READING_HISTORY,
}
STAR = {
    "dim_city": schemas.DIM_CITY,
    "dim_station": schemas.DIM_STATION,
    "fact_station_statement": schemas.FACT,
}
RAW = "staging_raw"
QUARANTINE = "raw_quarantine"
CHUNKS = "landed_chunks"
FETCHES = "fetch_register"
FIRST_FETCHES = "first_fetches"
STATION_BASE = "station_base"
LANDING_INDEX = "landing_index"
LANDING_RUNS = "landing_runs"
FETCHED_READINGS = "fetched_readings"
FAILED_FETCHES = "failed_fetches"
CURRENT = "current_availability"
#: Columns that tell the parts of a table; a star table is one part.
PARTS_OF = {RAW: ["date", "nom"], QUARANTINE: ["load_date"], CHUNKS: ["load_date"], FETCHES: ["load_date"], FIRST_FETCHES: [],
            STATION_BASE: ["created_date"], LANDING_INDEX: ["load_date"], LANDING_RUNS: ["date"],
            FETCHED_READINGS: ["load_date"], FAILED_FETCHES: ["load_date"], CURRENT: [], **{t: ["created_date"] for t in HISTORIES}, **{t: [] for t in STAR}}
SCHEMA_OF = {RAW: schemas.RAW, QUARANTINE: schemas.QUARANTINE, CHUNKS: schemas.CHUNKS,
             FETCHES: schemas.FETCHES, FIRST_FETCHES: schemas.FIRST_FETCHES, STATION_BASE: schemas.STATION_HISTORY,
             LANDING_INDEX: schemas.LANDING_INDEX, LANDING_RUNS: schemas.LANDING_RUNS,
             FETCHED_READINGS: schemas.FETCHED_READINGS, FAILED_FETCHES: schemas.FAILED_FETCHES,
             CURRENT: schemas.CURRENT_AVAILABILITY, **HISTORIES, **STAR}

SLOTS = "map<string,map<string,int>>"
#: One row per change: the slots of all parts by table, and those that the last rebuild replaced.
CATALOGUE = f"number bigint, slots {SLOTS}, replaced {SLOTS}"

Slots = dict[str, dict[str, int]]


def part_name(*values: dt.date | str | None) -> str:
    """Name of a part in the catalogue, as ``part_column`` gives it."""
    return "/".join("" if value is None else str(value) for value in values)


def part_column(table: str) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in PARTS_OF[table]])


def stored_schema(table: str) -> T.StructType:
    """Columns as stored: data columns, then the partition columns."""
    fields = {f.name: f for f in SCHEMA_OF[table].fields}
    parts = [fields.pop(name) for name in PARTS_OF[table]]
    return T.StructType([*fields.values(), *parts, T.StructField("slot", T.IntegerType())])


class Warehouse:
    """Tables of one warehouse under ``root``, which has one writer at a time."""

    #: By root folder: what to call with the warehouse whenever a new fact is current.
    followers: ClassVar[dict[str, Callable[[Warehouse], object]]] = {}

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        last = self._last_catalogue()
        self._number = last["number"] if last else 0
        self._stored: Slots = last["slots"] if last else {}
        self._replaced: Slots = last["replaced"] if last else {}
        # As the running change leaves it; equal to what is stored when there is none.
        self._slots: Slots = copy.deepcopy(self._stored)
        self._changing = False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _last_catalogue(self) -> dict | None:
        try:
            kept = self.spark.read.schema(CATALOGUE).parquet(self.path("catalogue"))
        except AnalysisException:  # a new warehouse
            return None
        row = kept.where(F.col("number") == kept.select(F.max("number")).scalar()).first()
        return row.asDict() if row else None

    # Changes ---------------------------------------------------------------------------

    @contextmanager
    def change(self) -> Iterator[None]:
        """Everything written inside becomes current at once at the end, or not at all.

        A change within another one belongs to the outer one.
        """
        if self._changing:
            yield
            return
        self._changing, replaced = True, self._replaced
        try:
            yield
            if (self._slots, self._replaced) != (self._stored, replaced):
                self._store_catalogue()
        except BaseException:
            self._slots, self._replaced = copy.deepcopy(self._stored), replaced
            raise
        finally:
            self._changing = False

    def _store_catalogue(self) -> None:
        """The single step that makes a change current: one more file in the catalogue."""
        row = (self._number + 1, self._slots, self._replaced)
        self.spark.createDataFrame([row], CATALOGUE).coalesce(1).write.mode("append").parquet(self.path("catalogue"))
        new_fact = self._stored.get("fact_station_statement") != self._slots.get("fact_station_statement")
        self._number, self._stored = self._number + 1, copy.deepcopy(self._slots)
        if new_fact and self.root in self.followers:
            self.followers[self.root](self)

    def keep_replaced(self) -> None:
        """Keep the stored state, so that ``restore_replaced`` can return to it after this change."""
        self._replaced = copy.deepcopy(self._stored)

    def restore_replaced(self) -> None:
        """Return every table to the state kept last."""
        with self.change():
            if self._replaced:
                self._slots, self._replaced = self._replaced, {}

    # Tables ----------------------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return table in self._slots

    def create(self, table: str, initial: DataFrame | None = None) -> None:
        """Create ``table`` if absent, optionally filled with ``initial`` rows."""
        if not self.exists(table):
            with self.change():
                self.reset(table)
                if initial is not None:
                    self.replace_parts(table, initial)

    def reset(self, table: str) -> None:
        """Leave ``table`` without rows."""
        with self.change():
            self._slots[table] = {}

    def read(self, table: str, days: Iterable[dt.date] | None = None) -> DataFrame:
        """Current content of ``table``, or of some of its days, in declared column order."""
        slots = self._slots[table]
        if days is not None:
            wanted = {part_name(day) for day in days}
            slots = {part: slot for part, slot in slots.items() if part.split("/")[0] in wanted}
        columns = schemas.columns(SCHEMA_OF[table])
        if not slots:
            return self.spark.createDataFrame([], SCHEMA_OF[table]).select(*columns)
        scan = self.spark.read.schema(stored_schema(table)).parquet(self.path(table))
        return scan.where(self._among(table, slots)).select(*columns)

    def days(self, table: str) -> list[dt.date]:
        """Days of which a table has rows, oldest first."""
        return sorted({dt.date.fromisoformat(part.split("/")[0]) for part in self._slots[table]})

    def _among(self, table: str, slots: dict[str, int]) -> Column:
        """True for the rows of the given parts; Spark then reads no other folders."""
        current = F.lit(False)
        for slot in sorted(set(slots.values())):
            parts = [part for part, own in slots.items() if own == slot]
            current |= (F.col("slot") == slot) & (part_column(table).isin(parts) if PARTS_OF[table] else F.lit(True))
        return current

    def replace_parts(self, table: str, df: DataFrame, filled: Iterable[str] | None = None, emptied: Iterable[str] = ()) -> None:
        """Make ``df`` the whole content of the parts it holds, and leave the parts ``emptied`` without rows.

        ``filled`` names the parts that ``df`` has rows of; without it they are looked up in ``df``.
        """
        with self.change():
            if filled is None:
                filled = [row[0] for row in df.select(part_column(table)).distinct().collect()] if PARTS_OF[table] else [""]
            slots = {part: self._free_slot(table, part) for part in filled}
            if slots:
                self._write(table, df, slots, "overwrite")
            emptied = set(emptied)
            left = {part: slot for part, slot in self._slots.get(table, {}).items() if part not in emptied}
            self._slots[table] = left | slots

    def _free_slot(self, table: str, part: str) -> int:
        used = {state.get(table, {}).get(part) for state in (self._slots, self._stored, self._replaced)}
        return next(slot for slot in range(4) if slot not in used)

    def _write(self, table: str, df: DataFrame, slots: dict[str, int], mode: str) -> None:
        if not PARTS_OF[table]:
            # Its folder is written directly, so that a table without rows replaces what was there too.
            columns = schemas.columns(SCHEMA_OF[table])
            df.select(*columns).write.mode(mode).parquet(f"{self.path(table)}/slot={slots['']}")
            return
        slot = F.lit(min(slots.values()))
        for other in sorted(set(slots.values()))[1:]:
            slot = F.when(part_column(table).isin([part for part, own in slots.items() if own == other]), other).otherwise(slot)
        stored = df.withColumn("slot", slot).select(*schemas.columns(stored_schema(table)))
        (stored.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTS_OF[table], "slot").parquet(self.path(table)))

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table, leaving its files as they are; what a stopped change added to known parts stays."""
        slots = self._slots[table]
        new = ~part_column(table).isin(list(slots))
        with self.change():
            self.replace_parts(table, df.where(new))
            if slots:
                self._write(table, df.where(~new), slots, "append")

    def publish(self, table: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of a star table."""
        self.replace_parts(table, df)
