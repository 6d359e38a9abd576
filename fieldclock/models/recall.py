"""Cache expensive fits so that jobs in the same application don't retrain identical tree models."""

from collections import OrderedDict
from collections.abc import Callable, Hashable
from threading import Lock


class LRUCache:
    """Thread-safe LRU cache of up to ``capacity`` entries. Concurrent requests for a key share one computation."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._entries: OrderedDict[Hashable, tuple] = OrderedDict()
        self._lock = Lock()

    def get[T](self, key: Hashable, compute: Callable[[], T]) -> T:
        with self._lock:
            entry_lock, result = self._entries.setdefault(key, (Lock(), []))
            self._entries.move_to_end(key)
            while len(self._entries) > self._capacity:
                self._entries.popitem(last=False)
        with entry_lock:
            if not result:
                result.append(compute())
        return result[0]

    def clear(self) -> None:
        with self._lock:
            self._entries.clear()
