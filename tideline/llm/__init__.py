"""Operations for preparing language-model training data at corpus scale."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
