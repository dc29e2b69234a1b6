"""Large objects that a Python worker keeps between tasks, but not when it has other work."""

from __future__ import annotations

import gc
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager


class Resting:
    """Keeps one loaded object while tasks use it, and drops it some seconds after the last one ended.

    Spark gives a later stage the same workers; without this, each would still hold what an earlier
    stage had loaded.
    """

    def __init__(self, load: Callable, seconds: float = 3):
        self.load, self.seconds = load, seconds
        self.lock = threading.Lock()
        self.held = self.timer = None

    @contextmanager
    def use(self, content: bytes) -> Iterator:
        with self.lock:
            if self.timer:
                self.timer.cancel()
            if self.held is None or self.held[0] != hash(content):
                self.held = None
                self.held = (hash(content), self.load(content))
            timer, value = threading.Timer(self.seconds, self._drop), self.held[1]
            timer.daemon, self.timer = True, timer
        try:
            yield value
        finally:
            timer.start()

    def _drop(self) -> None:
        with self.lock:
            if self.timer is threading.current_thread():
                self.held = None
                gc.collect()
