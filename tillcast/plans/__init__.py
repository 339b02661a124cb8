"""End-to-end jobs that take input and output paths, run their stages and write the results."""
