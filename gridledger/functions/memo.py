"""Sharing derived frames between operators of one job."""

from __future__ import annotations

import functools


def _key_part(value):
    if value is None or isinstance(value, (bool, int, float, str)):
        return value
    months = getattr(value, "months", None)
    if months is not None:
        return ("months", tuple(months))
    raise TypeError


def shared(fn):
    """Build ``fn(tables, ...)`` once per input bundle and arguments.

    Arguments must be plain values or calendars; a call with any other
    argument (a DataFrame, say) is not shared.  Sharing keeps each statement's
    plan small: a sub-result used by several steps is one logical plan, whose
    exchanges Spark plans once and reuses.
    """

    @functools.wraps(fn)
    def wrapper(tables, *args, **kwargs):
        try:
            key = (
                fn.__module__,
                fn.__qualname__,
                tuple(_key_part(a) for a in args),
                tuple(sorted((k, _key_part(v)) for k, v in kwargs.items())),
            )
        except TypeError:
            return fn(tables, *args, **kwargs)
        if not hasattr(tables, "derived"):
            return fn(tables, *args, **kwargs)
        return tables.derived(key, lambda: fn(tables, *args, **kwargs))

    return wrapper
