"""Operators that prepare a text corpus for training language models."""

import sys

from bitecast.session import ship_by_value

ship_by_value(sys.modules[__name__])  # code in tasks needs no installed copy of the package
