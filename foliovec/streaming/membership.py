"""Stateful streaming operators that track each point's latest write and each document's points.

Writes are keyed by point and deletes by document, so there is one operator for each key.
`track_points` converts writes into moves out of and into documents. `track_documents` applies
those moves and the deletes, and emits the points to add or remove and the listing updates. Neither
handles vectors. Large documents are sharded into sections, which are tracked independently.

Spark calls Python once per state key, which costs far more than processing one point. Points and
sections are therefore hashed into buckets (the `cell` column), with one state key per bucket.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foliovec.schemas import DOCUMENT_KEY, POINT_KEY

# Event types: a point in the initial snapshot, a write, a write superseded by a known delete of
# its document, a point leaving its document because of a later write, and a document delete.
STORED = "stored"
WRITTEN = "written"
VOID = "void"
LEFT = "left"
DELETED = "deleted"
# Outcome types: a point to add, a point to remove, and a section summary (count and first point).
ADDED = "added"
REMOVED = "removed"
TALLIED = "tallied"

SECTION_SCHEMA = "collection_name string, document_id string, section int"
DESCRIPTION_SCHEMA = "filename string, total_pages int, embedding_dimension int"
CHANGES_SCHEMA = (
    f"event string, {SECTION_SCHEMA}, point_id string, {DESCRIPTION_SCHEMA}, "
    "written_at timestamp, source_id bigint, batch string"
)

_VERSION_SCHEMA = "point_id string, moment bigint, serial bigint, place string"
MOVES_SCHEMA = f"event string, collection_name string, {_VERSION_SCHEMA}, description string, batch string"
_OUTCOMES_SCHEMA = (
    "outcome string, place string, point_id string, description string, batch string, "
    "point_count bigint"
)
_MIN_LONG = -(1 << 63)


class _PointVersion(NamedTuple):
    """A single write of a point and the section it was routed to."""

    point_id: str
    moment: int
    serial: int
    place: str


class _Move(NamedTuple):
    event: str
    collection_name: str
    point_id: str
    moment: int
    serial: int
    place: str
    description: str
    batch: str

    @property
    def version(self) -> _PointVersion:
        return _PointVersion(self.point_id, self.moment, self.serial, self.place)


class _Outcome(NamedTuple):
    outcome: str
    place: str
    point_id: str = ""
    description: str = "{}"
    batch: str = ""
    point_count: int = 0


def track_points(changes: DataFrame, num_buckets: int) -> DataFrame:
    """Convert a `CHANGES_SCHEMA` stream to `MOVES_SCHEMA` rows, using last-write-wins per point.

    Stored points must arrive no later than any write. Duplicate changes have no further effect.
    """
    # Columns must be non-null, or pandas would cast integers to floats.
    moves = changes.select(
        "event",
        "collection_name",
        F.coalesce("point_id", F.lit("")).alias("point_id"),
        F.coalesce(F.unix_micros("written_at"), F.lit(_MIN_LONG)).alias("moment"),
        F.coalesce("source_id", F.lit(_MIN_LONG)).alias("serial"),
        F.to_json(F.struct(*DOCUMENT_KEY, "section")).alias("place"),
        F.to_json(F.struct("filename", "total_pages", "embedding_dimension")).alias(
            "description"
        ),
        "batch",
    )
    is_delete = F.col("event") == DELETED
    entry_schema = f"collection_name string, {_VERSION_SCHEMA}"
    point_moves = _apply_with_state(
        moves.where(~is_delete),
        POINT_KEY,
        num_buckets,
        _update_point_state,
        entry_schema,
        MOVES_SCHEMA,
    )
    return point_moves.union(moves.where(is_delete))


def track_documents(moves: DataFrame, num_buckets: int) -> DataFrame:
    """Convert a `MOVES_SCHEMA` stream to rows with an `outcome` and their section's key columns.

    An added point includes the `batch` of its write. A section summary includes the `point_count`
    and the id and description of the first point. Moves must be ordered across micro-batches:
    none may arrive in an earlier micro-batch than a move that `track_points` emitted before it.
    """
    entry_schema = f"{_VERSION_SCHEMA}, description string"
    outcomes = _apply_with_state(
        moves,
        ["place"],
        num_buckets,
        _update_section_state,
        entry_schema,
        _OUTCOMES_SCHEMA,
    )
    parsed_columns = {
        "place": F.from_json("place", SECTION_SCHEMA),
        "description": F.from_json("description", DESCRIPTION_SCHEMA),
    }
    return outcomes.withColumns(parsed_columns).select(
        "outcome", "place.*", "point_id", "description.*", "batch", "point_count"
    )


def _apply_with_state(
    moves: DataFrame,
    key_columns: list[str],
    num_buckets: int,
    update_fn: Callable[[list[tuple], list[_Move]], tuple[list[tuple], list[tuple]]],
    entry_schema: str,
    output: str,
) -> DataFrame:
    """Call `update_fn(entries, moves)` for each hash bucket that has new moves.

    `update_fn` returns the updated state entries and the output rows.
    """

    def update_bucket(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        columns = ([frame[name].tolist() for name in _Move._fields] for frame in frames)
        new_moves = [move for values in columns for move in map(_Move, *values)]
        entries, rows = update_fn(state.get[0] if state.exists else [], new_moves)
        state.update((entries,))
        if rows:
            yield pd.DataFrame(rows)

    by_bucket = moves.withColumn(
        "cell", F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))
    ).groupBy("cell")
    return by_bucket.applyInPandasWithState(
        update_bucket,
        output,
        f"entries array<struct<{entry_schema}>>",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _update_point_state(
    entries: list[tuple], writes: list[_Move]
) -> tuple[list[tuple], list[_Move]]:
    """Update each point's latest version and return the new state entries and resulting moves.

    A removed point keeps its entry as a tombstone, so a late write cannot restore it.
    """
    latest_versions = {
        (name, version[0]): _PointVersion(*version) for name, *version in entries
    }
    moves = []
    for write in sorted(writes, key=lambda write: write.event != STORED):
        point_key = write.collection_name, write.point_id
        if current := latest_versions.get(point_key):
            if (current.moment, current.serial) >= (write.moment, write.serial):
                continue
            moves.append(write._replace(event=LEFT, **current._asdict()))
        if write.event != VOID:
            moves.append(write)
        latest_versions[point_key] = write.version
    return [(name, *version) for (name, _), version in latest_versions.items()], moves


def _update_section_state(
    entries: list[tuple], moves: list[_Move]
) -> tuple[list[tuple], list[_Outcome]]:
    """Apply moves and deletes to the sections and return the new state entries and outcomes.

    Moves reference exact versions, so their order within a micro-batch does not matter.
    """
    moves_by_event = defaultdict(dict)
    for move in moves:
        moves_by_event[move.event][move.version] = move
    deleted_at = dict(
        sorted((delete.place, delete.moment) for delete in moves_by_event[DELETED])
    )

    def is_live(version: _PointVersion) -> bool:
        is_deleted = (
            version.place in deleted_at and version.moment <= deleted_at[version.place]
        )
        return not is_deleted and version not in moves_by_event[LEFT]

    old_state = {
        _PointVersion(*version): description for *version, description in entries
    }
    old_state |= {
        version: move.description for version, move in moves_by_event[STORED].items()
    }
    added = [
        move for version, move in moves_by_event[WRITTEN].items() if is_live(version)
    ]
    new_state = {
        version: description
        for version, description in old_state.items()
        if is_live(version)
    }
    new_state |= {move.version: move.description for move in added}

    outcomes = [
        _Outcome(REMOVED, removed.place, removed.point_id)
        for removed in old_state.keys() - new_state
    ]
    outcomes += [
        _Outcome(ADDED, move.place, move.point_id, batch=move.batch) for move in added
    ]
    outcomes += _summarize_sections(new_state, {move.place for move in moves})
    return [
        (*version, description) for version, description in new_state.items()
    ], outcomes


def _summarize_sections(
    descriptions: dict[_PointVersion, str], section_keys: set[str]
) -> Iterator[_Outcome]:
    versions_by_section = defaultdict(list)
    for version in descriptions:
        versions_by_section[version.place].append(version)
    for section_key in section_keys:
        if versions := versions_by_section[section_key]:
            first = min(versions)
            yield _Outcome(
                TALLIED,
                section_key,
                first.point_id,
                descriptions[first],
                point_count=len(versions),
            )
        else:
            yield _Outcome(TALLIED, section_key)
