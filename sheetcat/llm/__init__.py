"""Operators that prepare text, pages and vectors for training language models.

Nothing else in the library imports this subpackage. Its functions travel to Python tasks by value, so
executors need not have the library installed.
"""

from sheetcat.session import ship_with_tasks

ship_with_tasks(__name__)
