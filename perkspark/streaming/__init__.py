"""Structured Streaming jobs over arriving activities and form posts.

Sources are folders of Parquet files read with the table's fixed schema. Every
job keeps its offsets and state in a checkpoint folder, so a restart resumes
where it stopped; sinks are either Spark's file sink (exactly once) or a
``foreachBatch`` write into a folder named by the batch id, which a replayed
batch overwrites with the same rows. No watermark is set on arrival time: a late
row is never dropped, and deduplication by id keeps its state in RocksDB.
"""
