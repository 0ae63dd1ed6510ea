"""Predefined queries over the standard tables in a data directory. Each takes ``(spark, data_dir)``.

Queries run the jobs and operators on those tables with default settings. Any output files are written to a new
directory under ``spark.checkpoint.dir``; call the underlying job directly to use custom paths.
"""

# Names of the saved production model and its candidate replacement.
PRIMARY_MODEL = "primary"
CANDIDATE_MODEL = "candidate"
