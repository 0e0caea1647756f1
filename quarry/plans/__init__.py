"""Jobs over the stored tables; each takes a Spark session and the folder holding the tables."""
