"""Per-worker memoization of expensive functions over string arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-worker cache limits: the number of keys and their total size in bytes.
_MOST_STRINGS, _MOST_BYTES = 2**19, 2**24


class MemoizedFunction:
    """Wraps a vectorized string function so that only cache misses are computed."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._strings = pa.array([], pa.string())
        self._results: list[pa.Array] = []

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.dictionary_encode()
        distinct = encoded.dictionary
        n_cached = len(self._strings)
        # Build the hash table on the small input and probe it with the much larger cache.
        matches = pc.index_in(self._strings, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = n_cached + np.arange(len(misses))

        new_keys = distinct.take(misses)
        all_keys = pa.concat_arrays([self._strings, new_keys])
        results = pa.concat_arrays([*self._results, self._compute(new_keys)])
        is_full = len(all_keys) > _MOST_STRINGS or all_keys.nbytes > _MOST_BYTES
        n_retained = n_cached // 2 if is_full else len(all_keys)
        self._strings, self._results = all_keys[:n_retained], [results[:n_retained]]
        return results.take(cache_indices).take(encoded.indices)
