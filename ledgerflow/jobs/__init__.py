"""Named jobs. Each takes ``(spark, data_dir)``, reads the input tables from
``data_dir`` and returns its result as a DataFrame; jobs that save tables
write them into fresh schemas of their own and return the table read back."""
