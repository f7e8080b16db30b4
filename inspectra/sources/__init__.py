"""Table readers, CSV sinks and readers, landing and the CSV-line parser."""
