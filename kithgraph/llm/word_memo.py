"""Cache token ids by word, so that a worker tokenizes each distinct word only once."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Larger slices contain more repeated words and amortise the full cache scan that each slice requires.
CACHE_SLICE_BYTES = 4 << 20
_NEW_WORD_BATCH_SIZE = 2000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordTokenCache:
    """Caches words and their token ids in Arrow arrays, and stops adding entries at `max_bytes`."""

    def __init__(self, max_bytes: int = 48 << 20):
        self._room = max_bytes
        self._words, self._ids = [], []

    def encode(
        self, words: pa.ListArray, tokenize: Callable[[list[str]], Sequence]
    ) -> pa.ListArray:
        """Return the concatenated token ids for each list of words. `tokenize` is called only on cache misses."""
        dict_encoded = pc.dictionary_encode(words.flatten())
        ids_by_word = self._ids_of(
            dict_encoded.dictionary.cast(pa.string()), tokenize
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    def _ids_of(self, distinct_words: pa.Array, tokenize) -> pa.ListArray:
        match_indices = pc.index_in(
            pa.chunked_array(self._words, pa.string()), distinct_words
        )
        hit_indices = match_indices.drop_null().to_numpy()
        cached_ids = (
            pa.chunked_array(self._ids, _TOKEN_IDS_TYPE)
            .filter(match_indices.is_valid())
            .combine_chunks()
        )

        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        strings = new_words.to_numpy(zero_copy_only=False)
        batches = (
            strings[start : start + _NEW_WORD_BATCH_SIZE].tolist()
            for start in range(0, len(new_words), _NEW_WORD_BATCH_SIZE)
        )
        new_ids = pa.chunked_array(
            [pa.array(tokenize(batch), _TOKEN_IDS_TYPE) for batch in batches],
            _TOKEN_IDS_TYPE,
        ).combine_chunks()
        if len(new_words) and new_words.nbytes + new_ids.nbytes <= self._room:
            self._room -= new_words.nbytes + new_ids.nbytes
            self._words.append(new_words)
            self._ids.append(new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
