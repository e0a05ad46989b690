"""Jobs: each takes a SparkSession and the folder holding the stored tables
and returns the result DataFrame, lazily."""
