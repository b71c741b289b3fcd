"""DataFrame-to-DataFrame transformations.

By convention, a ``log`` argument is the raw action log, and an ``actions`` argument is the typed
table returned by :func:`shoptrail.operators.actions.normalize_actions`.
"""
