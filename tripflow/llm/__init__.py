"""Text corpus preprocessing for language model training.

The operators take *documents*: a DataFrame with an integer ``doc_id``, a ``text`` column and any other columns.
Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import tripflow

# Pickle task functions by value so that the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(tripflow)
