"""Library tests. ``TEST_DATA_DIR`` must point to the directory containing ``sf0.01``."""

import os

# Use one thread for NumPy linear algebra, since extra threads would contend with Spark for cores.
os.environ.setdefault("OMP_NUM_THREADS", "1")
