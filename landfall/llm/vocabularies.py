"""Load tokenizer files and cache tokenization results per distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from landfall.sources import files

# Per-task cache limit. Entries are evicted once the cached words and results exceed this size.
MEMO_BYTES = 32 * 2**20


def read_tokenizer_file(
    spark: SparkSession, name: str, folder: str | None = None
) -> bytes:
    """Read the file ``name`` from ``folder`` (default ``$TOKENIZER_DIR``). A path without a URI scheme is local.

    The file is read on the driver and serialised with the tasks, so executors do not need their own copy.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    return files.read_bytes(
        spark,
        files.join(
            folder if ":/" in folder else f"file:{os.path.abspath(folder)}", name
        ),
    )


class WordCache:
    """Memoises a vectorised function of words, evaluating it only on distinct words that are not cached."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]) -> None:
        self._compute = compute
        self._seen: list[tuple[pa.Array, pa.Array]] = []

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            sum(keys.nbytes + results.nbytes for keys, results in self._seen)
            > MEMO_BYTES
        ):
            # Evict the newer half, because the earliest cached words tend to be the most frequent.
            del self._seen[len(self._seen) // 2 :]
        encoded = words.dictionary_encode()
        matches = pc.index_in(
            pa.chunked_array([keys for keys, _ in self._seen], words.type),
            encoded.dictionary,
        )
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        new_words = encoded.dictionary.take(miss_indices)
        computed = self._compute(new_words)
        cached = pa.chunked_array(
            [results for _, results in self._seen], computed.type
        ).filter(matches.is_valid())
        if len(miss_indices):
            self._seen.append((new_words, computed))
        positions = np.empty(len(encoded.dictionary), np.int32)
        positions[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(positions)
        )
        return pa.concat_arrays([*cached.chunks, computed]).take(
            positions[encoded.indices.to_numpy()]
        )
