"""Structured Streaming jobs over landing folders.

Landed files arrive in a folder; a file stream source reads them in arrival
order and each micro-batch is applied with ``foreachBatch`` into committed runs
(see :mod:`gasledger.sources.runlog`). Progress is checkpointed by Spark; a
batch replayed after a restart finds its commit marker and is skipped, so
results are written exactly once. No watermark is used: a restatement for any
past gas day must still reach the log.
"""
