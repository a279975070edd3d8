"""Input file readers and warehouse table storage."""
