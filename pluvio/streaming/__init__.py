"""Structured Streaming jobs.

Each stream processes micro-batches with ``foreachBatch``. A batch's writes
go to partitions keyed by the batch id and are overwritten on replay, so a
batch retried after an executor loss or a restart never doubles rows; the
checkpoint records which input files or rows are done. Marts that need
whole-table answers (means, modes, ranks) are recomputed only for the keys
a batch touched.
"""
