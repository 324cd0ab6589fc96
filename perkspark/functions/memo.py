"""Reuse of built column expressions.

Building an expression costs one call into the JVM per function; the cleaning and
label expressions are rebuilt by every job. Expressions are immutable, so those
built from column names and constants are kept and handed out again.
"""

from __future__ import annotations

import functools

_SIMPLE = (str, int, float, bool, type(None))


def column_memo(fn):
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if all(isinstance(a, _SIMPLE) for a in args) and all(isinstance(v, _SIMPLE) for v in kwargs.values()):
            key = (args, tuple(sorted(kwargs.items())))
            if key not in cache:
                cache[key] = fn(*args, **kwargs)
            return cache[key]
        return fn(*args, **kwargs)

    return wrapper
