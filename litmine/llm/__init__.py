"""Preparation of language-model training data: deduplication, filtering, scoring, search and tokenising as Spark jobs.

Functions of this package travel to the workers with each job, so the package has to be installed on the driver only.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
