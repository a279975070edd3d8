"""Data quality audits for rejected, duplicate, late-arriving and outlier records."""
