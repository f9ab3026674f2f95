"""Corpus preparation for language-model training: filtering, deduplication, mixing, packing and vector search.

Functions that run inside Spark's Python workers are shipped with the job, so executors need this
package's dependencies (numpy, pandas, xxhash, tiktoken) but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
