"""Parquet tables that take frequent small writes and stay readable throughout.

Plain Parquet has no upsert, and rewriting every customer for each micro-batch would not scale.
So each write adds a folder holding only its own rows, and reading merges the folders by key.
"""

import time
from collections import deque
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType

from lapsewise.runtime.files import Files, Journal, OwnFolder
from lapsewise.runtime.literals import literal_table

_PART_NUMBER_COL = "_part_number"
_TIER_SIZE = 8
_BASE_TIER = -1

# Increments are folded into the base once they have this share of its size. That rewrites each
# byte a bounded number of times, and keeps readers from merging much more than they return.
_COMPACTION_RATIO = 0.25


@dataclass(frozen=True)
class TableSpec:
    """Layout of a live table.

    Without ``keys`` the table only grows. With them it has one row per key: columns named in
    ``combine`` are folded with that one of Spark's aggregates, and the others take the value
    written last. Filters on the columns in ``partition_by`` skip whole files.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    combine: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()


class BatchMark(NamedTuple):
    """Identifies a write, so that repeating it changes nothing. A writer's numbers only rise."""

    writer: str
    number: int = 0


class LiveTable:
    """A table with atomic, repeatable writes, for one writer at a time and any number of readers.

    A commit that finds another one in its place fails rather than undoing it.

    Folders that this object wrote and later merged away are removed after ``grace_seconds``,
    which leaves running queries time to finish. Those of earlier runs are never removed here;
    ``retired_folders`` names them.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, grace_seconds: int = 3600
    ):
        self._spark = spark
        self._path = path
        self._spec = spec
        self._schema = StructType.fromDDL(spec.schema)
        self._files = Files(spark)
        self._journal = Journal(self._files, f"{path}/journal")
        self._grace_seconds = grace_seconds
        self._own_folders: dict[str, OwnFolder] = {}
        self._retired: deque[tuple[float, OwnFolder]] = deque()

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def marks(self) -> dict[str, int]:
        """The number of each writer's last write."""
        return self._current()["marks"]

    def has(self, mark: BatchMark) -> bool:
        """Whether the marked write is already in the table."""
        return self.marks().get(mark.writer, -1) >= mark.number

    def note(self):
        """The value that a write last committed along with its rows, or None."""
        return self._current().get("note")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The current rows; with ``only``, those that match it on its columns, which are keys."""
        return self._merged(self._current()["parts"], only)

    def read_unmerged(self) -> DataFrame:
        """The rows as written, several per key, for searches that should not pay for a shuffle."""
        return self._stacked(self._current()["parts"]).drop(_PART_NUMBER_COL)

    def create_if_absent(self) -> None:
        if not self.exists():
            self.replace(literal_table(self._spark, [], self._spec.schema))

    def replace(self, rows: DataFrame) -> None:
        """Make these rows the whole table."""
        part = self._store(rows, _BASE_TIER)
        self._commit(self._current(), [part])

    def write(self, rows: DataFrame, mark: BatchMark | None = None, note=None) -> None:
        """Append the rows, or upsert them if the table has keys; give at most one row per key."""
        if mark and self.has(mark):
            return
        part = self._store(rows, tier=0)
        current = self._current()
        current["marks"] |= {mark.writer: mark.number} if mark else {}
        current |= {} if note is None else {"note": note}
        self._commit(current, self._compacted([*current["parts"], part]))

    def compact(self) -> None:
        """Fold all parts into one, so that reading needs no merge until the next write."""
        current = self._current()
        if len(current["parts"]) > 1:
            self._commit(
                current, [self._store(self._merged(current["parts"]), _BASE_TIER)]
            )

    def retired_folders(self) -> list[str]:
        """The folders still on disk that were once part of the table and no longer are."""
        entries = self._spark.read.schema("parts array<struct<folder: string>>")
        named = (
            entries.json(f"{self._path}/journal")
            .select(explode("parts.folder"))
            .distinct()
        )
        once = {row[0] for row in named.collect()}
        retired = once - {part["folder"] for part in self._current()["parts"]}
        return sorted(
            filter(self._files.exists, [f"{self._path}/parts/{n}" for n in retired])
        )

    def as_sql(self) -> str:
        """A query for the current rows that reads the journal anew each time it is resolved.

        A view over it follows any writer. Folders that the journal does not name are not read.
        """
        columns = self._merged_columns() if self._spec.keys else self._schema.names
        return f"""
            WITH latest AS (
                SELECT max_by(get_json_object(value, '$.parts'), _metadata.file_name) AS parts
                FROM text.`{self._path}/journal`
            ), aged AS (
                SELECT *, instr((SELECT parts FROM latest), folder) AS {_PART_NUMBER_COL}
                FROM parquet.`{self._path}/parts`
                WHERE contains((SELECT parts FROM latest), folder)
            )
            SELECT {", ".join(columns)} FROM aged {"GROUP BY ALL" if self._spec.keys else ""}
        """

    def _current(self) -> dict:
        return self._journal.latest() or {"number": 0, "parts": [], "marks": {}}

    def _store(self, rows: DataFrame, tier: int) -> dict:
        folder = self._files.new_folder(f"{self._path}/parts", "folder=part")
        self._own_folders[folder.name] = folder
        rows.to(self._schema).write.parquet(
            folder.path, "append", self._spec.partition_by or None
        )
        return {
            "folder": folder.name,
            "tier": tier,
            "bytes": self._files.size(folder.path),
        }

    def _compacted(self, parts: list[dict]) -> list[dict]:
        """Merge each full tier into one part of the next, so parts stay logarithmically few."""
        while (
            len(parts) >= _TIER_SIZE and parts[-_TIER_SIZE]["tier"] == parts[-1]["tier"]
        ):
            base, *increments = (part["bytes"] for part in parts)
            if self._spec.keys and sum(increments) >= _COMPACTION_RATIO * base:
                return [self._store(self._merged(parts), _BASE_TIER)]
            merged = self._merged(parts[-_TIER_SIZE:])
            parts = [*parts[:-_TIER_SIZE], self._store(merged, parts[-1]["tier"] + 1)]
        return parts

    def _commit(self, current: dict, parts: list[dict]) -> None:
        number = current.pop("number")
        self._journal.append(current | {"parts": parts}, after=number)
        now = time.monotonic()
        published = {part["folder"] for part in current["parts"]}
        for name in self._own_folders.keys() - {part["folder"] for part in parts}:
            if name in published:
                self._retired.append((now, self._own_folders.pop(name)))
            else:
                self._own_folders.pop(name).remove()
        while self._retired and now - self._retired[0][0] >= self._grace_seconds:
            self._retired.popleft()[1].remove()

    def _stacked(self, parts: list[dict]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        frames = [
            reader.parquet(f"{self._path}/parts/{part['folder']}") for part in parts
        ]
        frames = frames or [literal_table(self._spark, [], self._spec.schema)]
        numbered = [
            frame.withColumn(_PART_NUMBER_COL, lit(age))
            for age, frame in enumerate(frames)
        ]
        return reduce(DataFrame.unionByName, numbered)

    def _merged(self, parts: list[dict], only: DataFrame | None = None) -> DataFrame:
        rows = self._stacked(parts)
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        if (keys := self._spec.keys) and len(parts) > 1:
            values = [
                expr(column) for column in self._merged_columns() if column not in keys
            ]
            rows = rows.groupBy(*keys).agg(*values)
        return rows.to(self._schema)

    def _merged_columns(self) -> list[str]:
        """In SQL, each key, and the aggregate that merges each other column."""

        def merged(name: str) -> str:
            fold = self._spec.combine.get(name)
            return (
                f"{fold.__name__}({name})"
                if fold
                else f"max_by({name}, {_PART_NUMBER_COL})"
            )

        return [
            n if n in self._spec.keys else f"{merged(n)} AS {n}"
            for n in self._schema.names
        ]
