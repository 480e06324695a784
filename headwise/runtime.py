"""Make the package's Python steps runnable on executors.

Functions that run inside Spark tasks (the model call, the CSV parser) are sent
to executors with cloudpickle. By default cloudpickle sends module functions by
reference, which fails on executors where this package is not installed. The
package is registered to be pickled by value instead, so a job works whether or
not the package was shipped with ``--py-files``.
"""

from __future__ import annotations

_registered = False


def ship_code() -> None:
    global _registered
    if _registered:
        return
    import headwise
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(headwise)
    _registered = True
