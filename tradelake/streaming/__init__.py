"""Structured Streaming jobs that keep lake tables up to date as files arrive.

Corrections can arrive years late, so no job uses a watermark. Every micro-batch write is idempotent,
which makes the results independent of arrival order, batching, failures and restarts.

Each job's `writer` returns a `DataStreamWriter` with its checkpoint location set. Configure a trigger
and call `start()`. For jobs that aggregate, prefer streams created from `sinks.build_stateful_session`.
"""
