"""orderly: put keyed, out-of-order events back in event-time order on Spark.

The library groups events into sessions (a quiet gap, or an end marker followed by a
quiet gap), returns each session as an ordered list or as numbered rows, checks that
results are sorted and complete, profiles disorder and lateness, ingests raw JSON
messages, and runs the same session logic on Structured Streaming.

Everything is a function from DataFrame to DataFrame; per-key ordering is computed
with a bucketed two-level scan so that one very large key never lands in one task.
"""

__version__ = "0.1.0"
