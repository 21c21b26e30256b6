"""Subword tokenization with a pretrained tokenizer file."""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corpuslake.llm import arrays
from corpuslake.llm.texts import SPACE, Texts, between, is_byte_in

# Texts are encoded in chunks of this size to amortize the per-chunk cost of the cache lookup.
ENCODE_CHUNK_BYTES = 4 << 20

_MAX_CACHED_PIECES = 1 << 20
_MAX_CACHED_PIECE_LENGTH = 32
_BYTES_PER_CALL = 1 << 16
# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# The character that represents a space in byte-level vocabularies.
_BPE_SPACE_MARKER = "Ġ"


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def encoder_for(path: str) -> "Encoder":
    """Return this process's cached encoder. The file must exist at ``path`` on every node."""
    return Encoder(path)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    A byte-level BPE tokenizer never merges across the space before a word, or between a letter and
    the punctuation after it. Texts are split at these boundaries, and only pieces missing from the
    per-process cache are passed to the library. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        tokens = [
            self._tokenizer.id_to_token(token_id) or "" for token_id in range(self.size)
        ]
        self.starts_word = np.array(
            [token.startswith(_BPE_SPACE_MARKER) for token in tokens]
        )
        self._token_bytes = np.array([len(token) for token in tokens])
        self._by_piece = _splits_before_words(self._tokenizer)
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids, with ``end_id`` after each text, and the per-text offsets."""
        if self._by_piece:
            pieces, piece_offsets = _pretokenize(texts)
            dict_encoded = pieces.to_arrow().dictionary_encode()
            id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            id_lists = self._call(texts)
            piece_offsets = np.arange(len(texts) + 1)
        offsets = id_lists.offsets.to_numpy()[piece_offsets]
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces, using the cache where possible."""
        positions = np.full(len(pieces) + 1, -1)
        cache_to_input = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        positions[cache_to_input] = np.arange(len(cache_to_input))
        misses = np.flatnonzero(positions[:-1] < 0)
        positions[misses] = len(cache_to_input) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        new_ids = self._encode_pieces(Texts.of(new_pieces))
        id_lists = pa.concat_arrays([self._ids, new_ids]).take(positions[:-1])

        # Frequent pieces are cached early, so evict the newest entries.
        keep_count = (
            _MAX_CACHED_PIECES * 3 // 4
            if len(cache_to_input) > _MAX_CACHED_PIECES
            else len(cache_to_input)
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(new_pieces), _MAX_CACHED_PIECE_LENGTH
        )
        self._pieces = pa.concat_arrays(
            [self._pieces[:keep_count], new_pieces.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays(
            [self._ids[:keep_count], new_ids.filter(is_cacheable)]
        )
        return id_lists

    def _encode_pieces(self, pieces: Texts) -> pa.Array:
        """Encode each run of pieces as one text, then split the ids per piece by byte offset."""
        starts = pieces.offsets[:-1]
        is_run_start = ~_word_boundaries(pieces.data)[starts] | (pieces.sizes < 2)
        is_run_start[::64] = True
        runs = Texts(pieces.data, np.append(starts[is_run_start], len(pieces.data)))
        ids = self._call(runs).values
        byte_offsets = arrays.lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(byte_offsets, pieces.offsets), ids
        )

    def _call(self, texts: Texts) -> pa.Array:
        strings = texts.to_arrow().view(pa.large_string())
        id_lists = [self._ids[:0]]
        for batch_slice in arrays.slices_by_size(texts.sizes, _BYTES_PER_CALL):
            batch = strings[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(id_lists)


def _splits_before_words(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return required_config.items() <= config.items() and all(
        re.fullmatch(r"<[0-~]+", token.content) and not (token.lstrip or token.rstrip)
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces whose next byte cannot start whitespace or a special token."""
    boundaries = np.zeros(len(data), bool)
    can_start_word = (data[1:] > SPACE) & ~is_byte_in(
        data[1:], _UNICODE_SPACE_LEAD_BYTES + b"<"
    )
    boundaries[:-1] = (data[:-1] == SPACE) & can_start_word
    return boundaries


def _pretokenize(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into pieces and return them with the index of each text's first piece."""
    split_mask = np.append(_word_boundaries(texts.data), True)
    split_mask[1:-1] |= between(texts.data[:-1] | 32, "a", "z") & (
        texts.data[1:] < ord("0")
    )
    split_mask[texts.offsets] = True
    offsets = np.flatnonzero(split_mask)
    return Texts(texts.data, offsets), np.searchsorted(offsets, texts.offsets)
