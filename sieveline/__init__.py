"""sieveline: binary-classification experiments on Spark DataFrames.

Feature preparation (category codes, vectors, scaling), chi-square feature
ranking, linear SVM / logistic regression / Naive Bayes training, exact ROC and
PR evaluation, and the sweeps, sources, sinks and streams built from them.
"""

import sys

__version__ = "0.4.0"

from pyspark import cloudpickle

# Ship the package's own functions (used by a few Arrow-batched UDFs) to the
# Python workers by value, so executors need no separate installation.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
