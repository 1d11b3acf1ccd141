"""Operations for preparing language-model training data: deduplication, scoring, mixing, packing."""

import sys

from pyspark import cloudpickle

# Python functions travel inside each job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
