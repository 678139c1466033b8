"""Streaming and incremental versions of the jobs.

Streaming jobs take a streaming DataFrame (from files, Kafka or any other
source), an output folder and a checkpoint folder, and return the running
``StreamingQuery``. Outputs are written one folder per micro-batch
(``batch=<id>``), replacing that folder if the batch is replayed after a
failure, so a restart from the checkpoint never duplicates output. Reader
functions turn those folders into the current state.
"""
