"""The classifier on Spark: weights are stored in a table, and tasks score and train on slices."""
