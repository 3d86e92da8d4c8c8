"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. `tapewatch.llm.queries` applies each operator
to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
