"""Structured Streaming jobs: continuous raw ingest, counts, fact load and zone revenue.

All jobs keep progress in a checkpoint folder, so a stopped job restarts where
it left off.  Writes inside ``foreachBatch`` replace what the batch wrote
before (by partition or batch id), so a batch replayed after a failure leaves
the same result as one run.
"""
