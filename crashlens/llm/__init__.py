"""Preparing text for training language models: deduplication, filtering,
scrubbing, decontamination, chat formatting and packing of document tables.

Functions that run inside Spark's Python workers travel with the job, so
executors need numpy, pandas and pyarrow, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
