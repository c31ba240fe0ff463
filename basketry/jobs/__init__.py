"""Ready-made jobs over a folder of tables, one function per job, each taking (spark, data_dir)."""
