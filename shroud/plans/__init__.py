"""Jobs over a folder of Parquet tables: each function takes
``(spark, base_dir)``, reads the tables it needs and returns a DataFrame."""
