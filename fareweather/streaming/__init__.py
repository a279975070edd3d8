"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

The jobs do not use watermarks. Trips can arrive months late, and faulty clocks produce timestamps
years in the future, so a watermark would drop valid data. State remains small because it is keyed
by day, by zone and hour, or by file, never by trip. It is stored in tables of running totals that
are tied to the stream's checkpoint: keep or drop them together.

Each job starts and returns a query. By default, the query processes all available files and stops;
with an ``every`` trigger interval, such as ``"5 minutes"``, it keeps running. Checkpoints are stored
under the warehouse root and writes are idempotent, so a restart never loses or duplicates a batch.
"""
