"""Inspection-records analytics on Spark: cleaning, histories, cohort rates, quality, feeds and streams."""
