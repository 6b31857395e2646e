"""Incremental versions of the main jobs, on Structured Streaming.

Every job reads a stream of files (raw log lines or typed action rows),
keeps its progress in a checkpoint folder, and writes its output so that a
micro-batch replayed after a failure or a restart replaces what that same
batch wrote before instead of adding to it.
"""
