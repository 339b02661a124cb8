import os

# The brute-force checks multiply tiny matrices, where multithreading only adds overhead.
os.environ.setdefault("OMP_NUM_THREADS", "1")
