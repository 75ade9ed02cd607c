"""Retry connection errors with exponential backoff to avoid overloading a recovering system."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import TypeVar

T = TypeVar("T")

log = logging.getLogger(__name__)


class ServerUnavailable(ConnectionError):
    """A database or search server is unreachable or temporarily unable to process a request in full."""


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff in seconds, growing by ``factor`` up to ``longest_wait``. ``retries=None`` is unlimited."""

    first_wait: float = 0.2
    factor: float = 2.0
    longest_wait: float = 10.0
    retries: int | None = 30
    sleep: Callable[[float], None] = time.sleep

    def _waits(self) -> Iterator[float]:
        delay = self.first_wait
        while True:
            delay = min(delay, self.longest_wait)
            yield delay
            delay *= self.factor

    def call(self, action: Callable[[], T]) -> T:
        """Run ``action``, retrying on ``ConnectionError`` until retries are exhausted. Other errors propagate."""
        for delay in islice(self._waits(), self.retries):
            try:
                return action()
            except ConnectionError as error:
                log.warning("trying again in %.1f s after: %.200s", delay, error)
                self.sleep(delay)
        return action()
