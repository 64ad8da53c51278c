"""Row comparison helpers for the tests."""

import math


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df, columns=None):
    """Rows of a Spark DataFrame as a sorted list of tuples, floats rounded."""
    cols = columns or df.columns
    out = [tuple(normalize(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=repr)


def expected_rows(rows, columns):
    out = [tuple(normalize(r[c]) for c in columns) for r in rows]
    return sorted(out, key=repr)
