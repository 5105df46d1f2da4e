"""Preparing text corpora for language-model training: de-duplication, scrubbing,
scoring, mixing and tokenising of the ``documents`` table."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Spark's workers with their code, so clusters need
# no installation of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
