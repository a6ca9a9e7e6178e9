"""Entity analytics for web archives, as Spark DataFrame jobs.

* ``functions``: column expressions for URLs, HTTP, HTML, tokens, hashes and vectors.
* ``sources``: readers and writers for archives, tables, text lines, taggers and models.
* ``operators``: DataFrame transformations.
* ``plans``: end-to-end jobs that read stored input and write or return results.
* ``streaming``: Structured Streaming versions of the jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python helpers that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
