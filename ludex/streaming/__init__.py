"""Structured Streaming jobs: the board and word replays, live game status and hourly
activity, each checkpointed and exactly-once against its sink."""
