"""Replay stored tables through a streaming job to backfill its state or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake.execution import run_concurrently, create_scratch_dir
from tradelake.sources.inputs import InputDatasets
from tradelake.streaming.sinks import build_stateful_session

NUM_MICRO_BATCHES = 3


def replay(
    inputs: InputDatasets,
    table_names: Sequence[str],
    build_writer: Callable[..., DataStreamWriter],
    *,
    aggregates: bool = False,
    num_micro_batches: int = NUM_MICRO_BATCHES,
) -> None:
    """Replay every row of `table_names` through the job that `build_writer` creates from one stream per table.

    Each row is hashed to exactly one micro-batch, so rows arrive out of order and a fetch's pages arrive
    separately. After each batch is written, the job resumes from its checkpoint, catches up and stops.
    """
    session = build_stateful_session(inputs.spark) if aggregates else inputs.spark
    stream_inputs = InputDatasets(session, create_scratch_dir(inputs.spark, "inbox"))

    def write_input_batch(table_name: str, batch_index: int) -> None:
        # Customs pages are expensive to parse, so split them into enough files to use all cores.
        df = (
            inputs.spread_table(table_name)
            if table_name == "trade_docs"
            else inputs.table(table_name)
        )
        hash_cols = ["doc_id"] if "doc_id" in df.columns else df.columns
        df.filter(
            F.pmod(F.xxhash64(*hash_cols), num_micro_batches) == batch_index
        ).write.parquet(stream_inputs.path(table_name), "append")

    for batch_index in range(num_micro_batches):
        run_concurrently(
            inputs.spark,
            [
                partial(write_input_batch, table_name, batch_index)
                for table_name in table_names
            ],
        )
        build_writer(*map(stream_inputs.stream, table_names)).trigger(
            availableNow=True
        ).start().awaitTermination()
