"""Exact, block-parallel execution of state machines over ordered rows.

A block can run once its initial state is known. To find those states without sending all rows through one
task, each block is first reduced to a small sketch from which its final state can be predicted. Blocks with
uncertain predictions are run speculatively, in parallel, from their predicted initial states until the states
are consistent across all blocks. Every pass resolves at least the first unresolved block, so a misprediction
affects run time but never the result.

When predictions keep failing and rows are narrow, a task runs a *segment* (or leg) of consecutive blocks, each from
the previous block's final state. Segments grow with each pass, and every pass resolves at least the first one.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from tillwatch.ordering.blocks import BLOCK_COLUMN, RangeBlocks, constant_array
from tillwatch.schemas import Schema, to_ddl
from tillwatch.session import ship_package

State = Any
STATE_COLUMN = "_state"

BlockEvaluator = Callable[[range, Iterator[list[np.ndarray]]], dict[int, Any]]
"""Computes a small result for each block in a segment from the block's input columns."""

BlockVisitor = Callable[[Sequence[range], BlockEvaluator], dict[int, Any]]
"""Runs one pass: evaluates the given segments in parallel and returns their results by block ID."""

_SEGMENT_GROWTH_FACTOR = 4


class SpeculativeRun(NamedTuple):
    """The result of running a block from an assumed initial state (``opening``) to its final state (``closing``)."""

    opening: State
    closing: State
    notes: Any


class Fold:
    """A state machine over the ``inputs`` columns, which it receives as NumPy arrays.

    States passed between blocks or micro-batches are small nested tuples of numbers. ``longest_leg`` is the maximum
    number of blocks whose inputs fit in one task.
    """

    inputs: Sequence[str]
    outputs: Schema
    start: State
    longest_leg = 1

    def run(
        self, state: State, *columns: np.ndarray
    ) -> tuple[Sequence[Sequence], State]:
        """Process consecutive rows of one key and return the output columns and the final state."""
        raise NotImplementedError

    def run_keys(self, offsets: np.ndarray, *columns: np.ndarray) -> Sequence[Sequence]:
        """Return outputs for complete key groups delimited by ``offsets``. Override to vectorise many small groups."""
        groups = (
            [column[start:end] for column in columns]
            for start, end in pairwise(offsets)
        )
        return list(
            map(
                np.concatenate,
                zip(*(self.run(self.start, *group)[0] for group in groups)),
            )
        )

    def sketch(self, *columns: np.ndarray) -> Any:
        """Summarize a block for ``predict``, independently of its initial state. The summary must be bounded in size."""

    def notes(self, initial_state: State, *columns: np.ndarray) -> Any:
        """Return metadata from a speculative run that ``predict`` can use for nearby initial states."""

    def predict(
        self, initial_state: State, sketch: Any, speculative_run: SpeculativeRun | None
    ) -> tuple[State, bool]:
        """Return a block's predicted final state and whether the prediction is exact."""
        return (speculative_run.closing if speculative_run else initial_state), False

    def same(self, first: State, second: State) -> bool:
        """Return whether two states are equal."""
        return first == second

    def closings(
        self, n_blocks: int, known_states: dict[int, State], visit: BlockVisitor
    ) -> list[State]:
        """Return each block's final state.

        A block starts from its entry in ``known_states`` if present, otherwise from the previous block's final state.
        """

        def run_speculatively(
            initial_state: State, columns: list[np.ndarray]
        ) -> SpeculativeRun:
            return SpeculativeRun(
                initial_state,
                self.run(initial_state, *columns)[1],
                self.notes(initial_state, *columns),
            )

        def run_or_sketch(block: int, columns: list[np.ndarray]) -> Any:
            return (
                run_speculatively(known_states[block], columns)
                if block in known_states
                else self.sketch(*columns)
            )

        def run_segment(
            assumed_states: dict[int, State],
            segment: range,
            blocks: Iterator[list[np.ndarray]],
        ) -> dict[int, SpeculativeRun]:
            state = assumed_states[segment.start]
            segment_runs = {}
            for block, columns in zip(segment, blocks):
                segment_runs[block] = run_speculatively(
                    known_states.get(block, state), columns
                )
                state = segment_runs[block].closing
            return segment_runs

        sketches = evaluate_each_block(visit, range(n_blocks), run_or_sketch)
        speculative_runs = {block: sketches.pop(block) for block in known_states}
        segment_length = 1
        while True:
            final_states, unresolved = propagate_block_states(
                self, n_blocks, known_states, sketches, speculative_runs
            )
            if not unresolved:
                return final_states
            speculative_runs |= visit(
                _plan_segments(unresolved, segment_length, n_blocks),
                partial(run_segment, unresolved),
            )
            segment_length = min(
                _SEGMENT_GROWTH_FACTOR * segment_length, self.longest_leg
            )


def evaluate_each_block(
    visit: BlockVisitor,
    blocks: Iterable[int],
    examine: Callable[[int, list[np.ndarray]], Any],
) -> dict[int, Any]:
    """Run one pass that applies ``examine`` to each block independently."""
    segments = [range(block, block + 1) for block in blocks]
    return visit(
        segments,
        lambda segment, columns: {segment.start: examine(segment.start, next(columns))},
    )


def fold_rows(
    rows: DataFrame,
    fold: Fold,
    order: Sequence[str],
    keys: Sequence[str] = (),
    resumed: Mapping[tuple, State] | None = None,
) -> DataFrame:
    """Run one state machine per key and add its output columns. Keys must be non-null and the order must be unique.

    ``resumed`` holds saved states for a small number of keys. If it is provided, even empty, the result includes
    a state column from which ``collect_final_states`` reads the states for the next run.
    """
    blocks = RangeBlocks(rows, order, keys)
    initial_states = {}
    if blocks.count > 1:
        boundary_rows = blocks.in_order(
            blocks.place_cut_keys(rows).where(blocks.has_cut_key())
        )
        initial_states = _resolve_initial_states(
            boundary_rows, blocks.cut_keys, fold, resumed or {}
        )
    return run_blocks(
        blocks.in_order(blocks.place(rows)), keys, fold, initial_states, resumed
    ).drop(BLOCK_COLUMN)


def fold_presorted(
    sorted_rows: DataFrame, n_blocks: int, fold: Fold, resumed: Mapping[tuple, State]
) -> DataFrame:
    """Run an unkeyed ``fold_rows`` without a shuffle, on rows that are already sorted and materialized with ``freeze``.

    Each partition is one block. Partitions must be consecutive, sorted and, if there are several, non-empty.
    """
    assigned_rows = sorted_rows.withColumn(BLOCK_COLUMN, F.spark_partition_id())
    initial_states = {}
    if n_blocks > 1:
        initial_states = _resolve_initial_states(
            assigned_rows.where(F.col(BLOCK_COLUMN) < n_blocks - 1),
            [()] * (n_blocks - 1),
            fold,
            resumed,
        )
    return run_blocks(assigned_rows, [], fold, initial_states, resumed).drop(
        BLOCK_COLUMN
    )


def collect_final_states(
    folded: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
) -> dict[tuple, State]:
    """Collect each key's final state to the driver. Use only with a small, fixed set of keys."""
    latest = (
        folded.where(F.col(STATE_COLUMN).isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(STATE_COLUMN, F.struct(*order)))
    )
    return {
        tuple(row[:-1]): as_state(json.loads(row[-1]))
        for row in latest.collect()
        if row[-1]
    }


def as_state(value: Any) -> State:
    """Restore a JSON-decoded state by recursively converting lists to tuples."""
    return tuple(map(as_state, value)) if isinstance(value, list) else value


def run_blocks(
    in_order: DataFrame,
    keys: Sequence[str],
    fold: Fold,
    initial_states: Mapping[tuple, State],
    resumed: Mapping[tuple, State] | None = None,
) -> DataFrame:
    """Run the fold over sorted blocks from ``initial_states``, keyed by ``(block, *key)``, streaming Arrow batches."""
    ship_package(in_order.sparkSession)
    output_schema = StructType.fromDDL(to_ddl(fold.outputs))
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]
    if resumed is not None:
        output_schema = output_schema.add(STATE_COLUMN, "string")
    group_columns = [BLOCK_COLUMN, *keys]

    def run_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, state = None, None
        for batch in batches:
            columns, output_chunks, states = (
                _to_numpy_columns(batch, fold.inputs),
                [],
                [None] * len(batch),
            )
            offsets, key_arrays = _find_key_runs(batch, group_columns)
            # Each task holds one block, so all keys except a batch's first and last are fully contained in the batch.
            inner_offsets = offsets[1:-1] if resumed is None else []
            for start, end in pairwise(
                offsets[[0, 1, -2, -1]] if len(inner_offsets) > 1 else offsets
            ):
                if len(inner_offsets) > 1 and start == inner_offsets[0]:
                    output_chunks.append(
                        fold.run_keys(
                            inner_offsets - start,
                            *(column[start:end] for column in columns),
                        )
                    )
                    continue
                group = tuple(
                    key_array[start : start + 1].item() for key_array in key_arrays
                )
                if group != current_group:
                    current_group = group
                    state = initial_states.get(
                        group, (resumed or {}).get(group[1:], fold.start)
                    )
                output_chunk, state = fold.run(
                    state, *(column[start:end] for column in columns)
                )
                output_chunks.append(output_chunk)
                if resumed is not None:
                    states[end - 1] = json.dumps(state)
            for name, arrow_type, column_chunks in zip(
                fold.outputs, arrow_types, zip(*output_chunks)
            ):
                batch = batch.append_column(
                    name,
                    pa.array(
                        np.concatenate(column_chunks), arrow_type, from_pandas=True
                    ),
                )
            yield (
                batch
                if resumed is None
                else batch.append_column(STATE_COLUMN, pa.array(states, pa.string()))
            )

    return in_order.mapInArrow(
        run_block, StructType([*in_order.schema, *output_schema])
    )


def _to_numpy_columns(
    rows: pa.RecordBatch | pa.Table, names: Sequence[str]
) -> list[np.ndarray]:
    return [rows.column(name).to_numpy(zero_copy_only=False) for name in names]


def _find_key_runs(
    batch: pa.RecordBatch, names: Sequence[str]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the offsets that delimit runs of equal values in the named columns, and those columns as arrays."""
    columns = _to_numpy_columns(batch, names)
    change_offsets = (
        np.flatnonzero(
            np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
        + 1
    )
    return np.concatenate([[0], change_offsets, [len(batch)]]), columns


def _resolve_initial_states(
    boundary_rows: DataFrame,
    boundary_keys: Sequence[tuple],
    fold: Fold,
    resumed: Mapping[tuple, State],
) -> dict[tuple, State]:
    """Compute each boundary key's initial state in the next block from its sorted rows up to the boundary."""
    ship_package(boundary_rows.sparkSession)
    boundary_rows = boundary_rows.select(BLOCK_COLUMN, *fold.inputs).persist()
    known_states = {
        block: resumed.get(key, fold.start)
        for block, key in enumerate(boundary_keys)
        if block == 0 or key != boundary_keys[block - 1]
    }
    try:
        final_states = fold.closings(
            len(boundary_keys),
            known_states,
            partial(_visit_segments, boundary_rows, fold.inputs),
        )
        return {
            (block + 1, *key): final_states[block]
            for block, key in enumerate(boundary_keys)
        }
    finally:
        boundary_rows.unpersist()


def propagate_block_states(
    fold: Fold,
    n_blocks: int,
    known_states: dict[int, State],
    sketches: dict[int, Any],
    speculative_runs: dict[int, SpeculativeRun],
) -> tuple[list[State], dict[int, State]]:
    """Return each block's known or predicted final state, and the assumed initial states of the unresolved blocks.

    All unresolved blocks run in one pass, so the number of passes depends on the longest chain of mispredictions
    rather than on the input size.
    """
    final_states, unresolved = [], {}
    for block in range(n_blocks):
        initial_state = (
            known_states[block] if block in known_states else final_states[-1]
        )
        speculative_run = speculative_runs.get(block)
        if speculative_run and fold.same(speculative_run.opening, initial_state):
            final_state = speculative_run.closing
            is_exact = True
        else:
            final_state, is_exact = fold.predict(
                initial_state, sketches[block], speculative_run
            )
        final_states.append(final_state)
        if not is_exact:
            unresolved[block] = initial_state
    return final_states, unresolved


def _plan_segments(
    unresolved: Iterable[int], max_length: int, n_blocks: int
) -> list[range]:
    """Cover the unresolved blocks, which must be sorted, with the fewest segments of at most ``max_length`` blocks."""
    segments: list[range] = []
    for block in unresolved:
        if not segments or block not in segments[-1]:
            segments.append(range(block, min(block + max_length, n_blocks)))
    return segments


def _visit_segments(
    in_order: DataFrame,
    inputs: Sequence[str],
    legs: Sequence[range],
    examine: BlockEvaluator,
) -> dict[int, Any]:
    """Evaluate the segments in ``legs`` in parallel and collect the results by block ID.

    If every segment is a single block, no shuffle is needed. Otherwise each block is serialized to one row, with
    booleans bit-packed, and shuffled by segment.
    """
    segment_by_start = {segment.start: segment for segment in legs}
    schema = "block int, content binary"
    all_single_block = all(len(segment) == 1 for segment in legs)

    def serialize(block: int, content: Any) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": pa.array([block], pa.int32()), "content": [pickle.dumps(content)]}
        )

    def evaluate_segment(
        start_block: int, blocks: Iterable[pa.Table]
    ) -> pa.RecordBatch:
        return serialize(
            start_block,
            examine(
                segment_by_start[start_block],
                (_to_numpy_columns(block, inputs) for block in blocks),
            ),
        )

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            block_id = batches[0].column(BLOCK_COLUMN)[0].as_py()
            rows = pa.Table.from_batches(batches).select(inputs)
            yield (
                evaluate_segment(block_id, [rows])
                if all_single_block
                else serialize(block_id, rows.combine_chunks())
            )

    def process_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        return pa.table(
            evaluate_segment(
                table["block"][0].as_py(),
                (pickle.loads(payload.as_py()) for payload in table["content"]),
            )
        )

    start_by_block = {block: segment.start for segment in legs for block in segment}
    results = in_order.where(
        f"{BLOCK_COLUMN} IN ({', '.join(map(str, start_by_block))})"
    ).mapInArrow(process_block, schema)
    if not all_single_block:
        segment_starts = constant_array(
            [start_by_block.get(block) for block in range(legs[-1].stop)], IntegerType()
        )
        repartitioned = results.withColumn(
            "leg", F.get(segment_starts, "block")
        ).repartition(len(legs), "leg")
        results = repartitioned.groupBy("leg").applyInArrow(process_segment, schema)
    return {
        block: result
        for row in results.collect()
        for block, result in pickle.loads(row.content).items()
    }
