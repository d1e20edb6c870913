"""End-to-end jobs: each is a function of a Spark session and a folder of tables."""
