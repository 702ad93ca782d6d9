"""Named queries over a directory containing the standard tables. Each query takes `(spark, data_dir)`."""
