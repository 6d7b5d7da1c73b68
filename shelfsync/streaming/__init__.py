"""Structured Streaming jobs: the live watcher, sync progress and the retry-ledger stream.

Each job writes to sinks under a checkpointed folder, so a restart neither loses
nor repeats output; the ``final_*`` readers turn the sinks into the job's result.
"""
