"""Text corpus preprocessing for language-model training.

The operators take *documents*: rows with ``doc_id`` and ``text``, plus ``lang`` and ``source``
where required. A *word* is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. Null text is always treated as an empty string. Extra input columns never
cause conflicts, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
