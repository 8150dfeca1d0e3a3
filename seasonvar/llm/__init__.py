"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with an id column and a text column, ``doc_id`` and ``text`` by
default. Reporting operators return their own schema; filtering operators, such as the ``drop_``
functions, preserve the input columns regardless of their names. ``queries`` runs each operator on
a directory of tables. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
