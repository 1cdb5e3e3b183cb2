"""Deadband thinning: keep a row only if it differs enough from the last one kept."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.times import HOUR, MICROS_PER_SECOND, floor_time
from meterlake.operators.lookup import Lookup
from meterlake.operators.timeline import SLICE_COLUMN, with_time_slice
from meterlake.schemas import LONG, build_schema
from meterlake.workspace import materialize

# The rows that one step of the search examines, over all stretches that are still open.
_LOOK_AHEAD = 256


@dataclass(frozen=True)
class Deadband:
    """Keep a row that moved by more than ``width`` or comes ``max_hold_seconds`` later.

    Both are measured from the last row kept, and the move is rounded to ``decimals``.
    """

    width: float
    max_hold_seconds: int
    decimals: int = 3

    @property
    def clear_move(self) -> float:
        """A move greater than this leaves the band however it is rounded."""
        return self.width + 10**-self.decimals

    @property
    def least_move(self) -> float:
        """The smallest move that leaves the band once it is rounded, found by bisection."""
        inside, outside = self.width, self.clear_move
        while (middle := (inside + outside) / 2) not in (inside, outside):
            inside, outside = (
                (inside, middle)
                if round(middle, self.decimals) > self.width
                else (middle, outside)
            )
        return outside

    def kept_rows(
        self, opens: np.ndarray, micros: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """The positions kept of rows in time order, of which the first and all that ``opens`` marks are.

        A row far enough from the one before is kept whatever came earlier. The stretches between
        such rows are searched side by side.
        """
        hold = self.max_hold_seconds * MICROS_PER_SECOND
        least_move = self.least_move
        jumps = (np.abs(np.diff(values)) > 2 * self.clear_move) | (
            np.diff(micros) >= hold
        )
        certain = np.concatenate([[True], opens[1:] | jumps, [True]])
        kept = certain.copy()
        micros = np.append(micros, 0)
        values = np.append(values, 0)
        anchors = examined = np.flatnonzero(certain[:-1] & ~certain[1:])
        while len(anchors):
            ahead = np.minimum(
                examined[:, None] + np.arange(1, 2 + _LOOK_AHEAD // len(anchors)),
                len(opens),
            )
            moved = np.abs(values[ahead] - values[anchors, None]) >= least_move
            leaves = (
                certain[ahead] | moved | (micros[ahead] - micros[anchors, None] >= hold)
            )
            found = leaves.any(axis=1)
            examined = np.where(
                found, examined + 1 + leaves.argmax(axis=1), ahead[:, -1]
            )
            anchors = np.where(found, examined, anchors)
            kept[anchors] = True
            anchors = anchors[~certain[examined]]
            examined = examined[~certain[examined]]
        return np.flatnonzero(kept[:-1])


def thin(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, band: Deadband
) -> DataFrame:
    """The rows kept of each key, with ``stands_for``: itself and the dropped rows after it.

    Each decision depends on the one before, which no built-in can express. Sorted rows stream
    through the task in Arrow batches, and only the last kept row is held in between.
    """
    columns = rows.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, dropped_since = [], 0
        for arrived in filter(len, batches):
            batch = pa.concat_batches([*held, arrived])
            opens = batch["_place"].to_numpy() == 1
            micros = batch[time].cast(pa.int64()).to_numpy()
            kept = band.kept_rows(opens, micros, batch[value].to_numpy())
            counts = np.diff(kept, append=len(batch))
            counts[0] += dropped_since
            yield batch.select(columns).take(kept[:-1]).append_column(
                "stands_for", pa.array(counts[:-1])
            )
            held = [batch.take(kept[-1:])]
            dropped_since = counts[-1] - 1
        for last in held:
            yield last.select(columns).append_column(
                "stands_for", pa.array([dropped_since + 1])
            )

    in_order = Window.partitionBy(*keys).orderBy(time)
    return (
        rows.withColumn("_place", F.row_number().over(in_order))
        .sortWithinPartitions(*keys, time)
        .mapInArrow(scan, build_schema(rows.schema, stands_for=LONG))
    )


def thin_in_pieces(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, band: Deadband
) -> DataFrame:
    """Like :func:`thin`, but cuts each key into pieces that different tasks can take.

    Every piece is first thinned on its own. It is then given the last row kept before it and
    thinned again, for as long as that row changes. Each round settles one more piece of a key at
    least, and usually all.
    """
    piece_keys = [*keys, "_piece"]
    pieces = materialize(_with_segment_start(rows, keys, time, value, band))
    is_own = F.col(time) >= F.col("_piece")
    earlier = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row = F.struct(time, *(name for name in rows.columns if name != time))

    kept = materialize(thin(pieces, piece_keys, time, value, band))
    while True:
        ends = kept.groupBy(*piece_keys).agg(
            F.max(F.when(is_own, row)).alias("_last"),
            F.max(F.when(~is_own, row)).alias("_given"),
        )
        due = ends.withColumn("_due", F.max("_last").over(earlier)).where(
            "_due IS DISTINCT FROM _given"
        )
        outdated = Lookup.of(due.select("_due.*", "_piece"), piece_keys)
        if outdated.is_empty:
            break
        again = thin(
            outdated.attach(pieces, "left_semi").unionByName(outdated.rows),
            piece_keys,
            time,
            value,
            band,
        )
        kept = materialize(
            outdated.attach(kept, "left_anti").unionByName(again).hint("rebalance")
        )
    own_rows = F.col("stands_for") - (~is_own).cast("int")
    return kept.groupBy(*rows.columns).agg(F.sum(own_rows).alias("stands_for"))


def _with_segment_start(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, band: Deadband
) -> DataFrame:
    """Add the time at which each row's piece opens: the hour, or the first jump of a time slice.

    A dropped row lies within the band of the last kept one. A row more than two band widths from
    the row before it is therefore kept whatever came earlier, so no repair reaches past it.
    """
    certain_jump = 2 * band.clear_move
    in_slice = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time)
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    jumps = F.abs(F.col(value) - F.lag(value).over(in_slice)) > certain_jump
    placed = with_time_slice(rows, time).repartition(*keys, SLICE_COLUMN)
    openings = (
        placed.withColumn("_jump_at", F.when(jumps, F.col(time)))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(F.min("_jump_at").alias("_opens_at"))
        .withColumn("_opened_at", F.max("_opens_at").over(earlier))
    )
    piece = F.when(F.col(time) >= F.col("_opens_at"), F.col("_opens_at"))
    return placed.join(openings, [*keys, SLICE_COLUMN]).select(
        *rows.columns,
        F.greatest(piece, "_opened_at", floor_time(time, HOUR)).alias("_piece"),
    )
