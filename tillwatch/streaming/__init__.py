"""Live services implemented as Structured Streaming queries.

Unbounded state, such as seen IDs and per-user totals, is aggregated in Spark's state store. Order-dependent processing
does not use the state store, because it assigns each key to a single task, so a hot user or the single global model
would become the bottleneck. Instead, services apply the batch operators to each micro-batch, keeping small state in
per-batch snapshots and expiring state in panes. All writes are idempotent, and a retried batch sees the same state as
its first attempt, so a restart neither loses nor duplicates data.
"""
