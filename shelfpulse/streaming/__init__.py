"""Tables maintained incrementally with Structured Streaming.

Arbitrarily late data is accepted, so no watermark could ever evict operator state. The running
state is therefore kept in the output tables themselves. Each micro-batch is upserted with its batch
ID as the version, which makes replays after a failure idempotent.
"""
