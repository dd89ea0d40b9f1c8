"""Subword tokenization using a public byte-pair encoding (BPE) vocabulary in tiktoken's rank format."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from staymix.llm.batches import lengths_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Token ids are stored in 16 bits. The highest id is reserved to mark the start and end of a text.
ID_COUNT = 2**16
BOUNDARY = ID_COUNT - 1

# BPE merging is quadratic in the length of a piece, so very long words are split into chunks.
_PIECE_PATTERN = r" ?[^ ]{1,64}"


def read_ranks(vocab_path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary's token-to-id mapping. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``."""
    lines = (
        Path(
            vocab_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if max(ranks.values()) >= BOUNDARY:
        raise ValueError(f"a vocabulary may have at most {BOUNDARY} ids")
    return ranks


def build_symbol_mapping(
    ranks: dict[bytes, int], counts: np.ndarray, num_symbols: int
) -> np.ndarray:
    """Map the most frequent ids to symbols in lexicographic token order. Rarer ids share the preceding symbol.

    Adjacent symbols therefore have similar prefixes and word-initial symbols are contiguous, which makes symbol
    ranges predictable.
    """
    sorted_ids = [rank for _, rank in sorted(ranks.items())]
    order = np.concatenate([np.setdiff1d(np.arange(ID_COUNT), sorted_ids), sorted_ids])
    is_frequent = np.isin(order, np.argsort(-counts, kind="stable")[:num_symbols])
    id_to_symbol = np.empty(ID_COUNT, np.uint16)
    id_to_symbol[order] = np.maximum(np.cumsum(is_frequent) - 1, 0)
    return id_to_symbol


class SubwordTokenizer:
    """Encodes words as subword ids, prefixing each word with a single space."""

    def __init__(self, ranks: dict[bytes, int]):
        # With no special tokens, tiktoken's scan for them stops at every character. This one never occurs in a word.
        special = {"\n": BOUNDARY}
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_PIECE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self._starts_word = np.zeros(ID_COUNT, bool)
        self._starts_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def spell(self, words: pa.Array) -> pa.Array:
        """Encode each word as token ids packed into bytes."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        ids = self._encoding.encode_to_numpy(f" {text}", disallowed_special=())
        byte_offsets = 2 * np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(ids.astype("<u2")),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def pack_ids(encoded_words: pa.Array, word_counts: np.ndarray) -> pa.Array:
    """Concatenate the encoded words of each consecutive text, adding a ``BOUNDARY`` id at both ends."""
    texts = pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(word_counts).astype(np.int32), encoded_words
        ),
        b"",
    )
    boundary_bytes = BOUNDARY.to_bytes(2, "little")
    return pc.binary_join_element_wise(boundary_bytes, texts, boundary_bytes, b"")


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the number of ids in each text."""
    texts = packed.to_pylist()
    return (
        np.frombuffer(b"".join(texts), "<u2"),
        np.fromiter(map(len, texts), np.int64) // 2,
    )
