"""Operators that turn raw text and embedding tables into training data for language models.

Their Arrow functions travel inside the tasks, so executors need no copy of this package.
"""

import sys

from voltaic.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])
