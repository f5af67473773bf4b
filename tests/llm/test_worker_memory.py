import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from runlens.llm.arrays import releasing_memory


def test_releases_pool_memory_before_task_and_after_arrays_are_freed(monkeypatch):
    array_refs, release_calls = [], []
    for name in ("default_memory_pool", "system_memory_pool"):
        pool = SimpleNamespace(
            release_unused=lambda: release_calls.append(
                [ref() is None for ref in array_refs]
            )
        )
        monkeypatch.setattr(pa, name, lambda pool=pool: pool)

    @releasing_memory
    def process_batches(batches):
        lookup_table = np.arange(10) * 2
        array_refs.append(weakref.ref(lookup_table))
        for batch in batches:
            yield int(lookup_table[batch])

    assert list(process_batches(iter([1, 2]))) == [2, 4]
    assert release_calls == [[], [], [True], [True]]
