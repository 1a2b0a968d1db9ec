"""Structured Streaming jobs.

Every job takes a streaming DataFrame, output and checkpoint locations on shared storage
and a trigger, and returns the started ``StreamingQuery``. Sinks are idempotent per batch
id: a retried micro-batch rewrites its own ``batch_id=N`` directory, so a restart from the
checkpoint neither loses nor repeats rows. ``trigger(availableNow=True)`` drains what is
available and stops; a processing-time trigger runs the job live.
"""
