"""Table-level jobs: each function takes a SparkSession and the folder of the input tables."""
