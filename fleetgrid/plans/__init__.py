"""End-to-end jobs.  Each public job takes a SparkSession and the folder holding the input tables."""
