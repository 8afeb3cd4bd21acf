"""Preparation of text corpora for training: scoring, filtering,
de-duplication, encoding, packing, sharding and search.

Every operator takes DataFrames and returns a DataFrame.  Functions that run
inside Python workers are shipped with the plan, so workers need numpy,
pyarrow, xxhash and tokenizers installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
