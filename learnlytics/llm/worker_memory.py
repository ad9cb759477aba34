"""One value per name that a Python worker keeps from task to task.

Spark sends functions to its workers by value, and with them fresh copies of their modules'
variables. What is dear to build and safe to share is therefore kept in a module of its own
that lives as long as the worker process.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import Any

_HOLDER = "learnlytics_worker_memory"


def kept(name: str, key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's value called ``name``, made anew when it was made for another ``key``."""
    holder = sys.modules.setdefault(_HOLDER, ModuleType(_HOLDER))
    found = getattr(holder, name, None)
    if found is None or found[0] != key:
        setattr(holder, name, None)  # the old value goes before the new one is built
        found = key, make()
        setattr(holder, name, found)
    return found[1]
