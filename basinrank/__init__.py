"""Rank listed companies by water risk with Spark.

``jobs`` and ``streaming`` contain the entry points that read and write table directories. They are built on
``plans`` (domain logic) and ``models`` (tree ensembles), which use the generic ``operators`` and
column ``functions``. All file I/O is in ``sources``.
"""

from basinrank.errors import (
    EmptyInputError,
    MalformedInputError,
    MissingInputError,
    SummaryTooLargeError,
)
from basinrank.settings import Settings

__all__ = [
    "EmptyInputError",
    "MalformedInputError",
    "MissingInputError",
    "Settings",
    "SummaryTooLargeError",
]
__version__ = "0.1.0"
