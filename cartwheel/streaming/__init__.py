"""Structured Streaming jobs over shop extracts landing as Parquet files.

Each job reads a landing folder as a file stream and keeps a keyed result
table up to date. Every micro-batch writes its changed keys to a folder named
after the batch id, replacing that folder if the batch is replayed, and the
checkpoint records which batches are done; so a stop and restart neither
loses nor repeats rows. Readers merge the batch folders by key, latest batch
first, and can read between batches.
"""
