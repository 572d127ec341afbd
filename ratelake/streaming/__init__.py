"""Structured Streaming: the message consumer (validate, dead-letter, deduplicate, append)
and the running estimate kept up to date after every micro-batch."""
