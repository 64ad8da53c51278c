"""Name rules: SQL-safe column names, table identifiers and storage paths.

All checks are whole-string Java regular expressions anchored with ``\\z``,
so a trailing newline never slips through as it would with ``$``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more non-empty segments of ASCII letters, digits, '-' and '_', joined by '/'.
PATH_PATTERN = r"^[A-Za-z0-9_-]+(?:/[A-Za-z0-9_-]+)*\z"
# One or more '.'-joined parts; each starts with a letter, continues with
# letters, digits or '_', and does not end in '_'.
_PART = r"[A-Za-z](?:[A-Za-z0-9_]*[A-Za-z0-9])?"
IDENTIFIER_PATTERN = rf"^{_PART}(?:\.{_PART})*\z"


def normalize_name(name: Column) -> Column:
    """Replace every run of characters other than ASCII letters and digits by one
    ``_`` and trim ``_`` from both ends; case is kept.  Idempotent."""
    return F.regexp_replace(F.regexp_replace(name, r"[^A-Za-z0-9]+", "_"), r"^_+|_+\z", "")


def normalize_name_py(name: str) -> str:
    """Python twin of :func:`normalize_name`, for names known on the driver."""
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^A-Za-z0-9]+", "_", name))


def is_valid_path(path: Column) -> Column:
    return F.coalesce(path.rlike(PATH_PATTERN), F.lit(False))


def is_valid_identifier(identifier: Column) -> Column:
    return F.coalesce(identifier.rlike(IDENTIFIER_PATTERN), F.lit(False))
