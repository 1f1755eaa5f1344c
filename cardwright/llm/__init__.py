"""Text corpus preparation for language-model training: filtering, deduplication, redaction, tokenization and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from cardwright import errors

# Pickle helpers by value so that executors don't need the library on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
