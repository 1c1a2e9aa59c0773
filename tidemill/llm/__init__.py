"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text``, and for some operators ``lang`` or ``source``. Web
pages are rows with ``page_id``, ``url`` and ``html``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need Tidemill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
