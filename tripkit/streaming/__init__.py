"""Structured Streaming jobs: incremental feed ingest, a live zone report, hourly
event-time counts with a lateness limit, first-arrival dedup, and a late-row split.

Every job reads new files from a landing folder, keeps its progress in a checkpoint
folder and writes with exactly-once semantics (the file sink's commit log, or
``foreachBatch`` writes keyed by the batch id, which a restarted batch overwrites).
Each ``run_*`` call processes everything available and stops
(``trigger(availableNow=True)``); run it again, after a stop or a crash, and it resumes
from the checkpoint.
"""
