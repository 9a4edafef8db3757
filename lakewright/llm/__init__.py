"""Jobs that prepare language-model training text: deduplication, filtering, scoring and mixing.

Functions of this package that run inside tasks travel with them, so executors need only
the third-party packages installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
