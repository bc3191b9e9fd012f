"""Encode batches of text with a pretrained tokenizer, caching the token IDs of each word."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib import metadata
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillhouse.llm.batches import get_bytes_and_offsets, lengths_to_offsets

MAX_FILE_BYTES = 64 << 20
# Bytes of text per encode call. Each call also has overhead that grows with the word cache.
SLICE_BYTES = 4 << 20

_MAX_CACHE_BYTES = 14 << 20
_WORDS_PER_PHRASE = 256
# The second-to-last UTF-8 byte of each non-ASCII whitespace character and SentencePiece's U+2581.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), list(b"\xc2\x80\x81\x96\x9a"))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
_CROSSES_WORD_BOUNDARY = re.compile("[^ \n▁][ \n▁]|[A-Za-z][.,]")

Encode = Callable[[bytes], list[int]]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer vocabulary file, broadcast so that executors do not need a local copy.

    Attributes:
        library: ``tokenizers`` for a ``.json`` file, ``sentencepiece`` for a ``.model`` file.
        version: Hash of the file content and library version, which determine the token IDs.
        shared: Broadcast dict holding the file ``content`` and each worker's cached ``encoder``.
    """

    library: str
    version: str
    shared: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> TokenizerFile:
        """Load the file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(path.suffix)
        if library is None or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no .json or .model file of up to {MAX_FILE_BYTES} bytes."
            )
        content = path.read_bytes()
        version = hashlib.sha256(
            f"{library} {metadata.version(library)} ".encode() + content
        )
        return cls(
            library,
            version.hexdigest(),
            spark.sparkContext.broadcast({"content": content}),
        )

    def encoder(self) -> Encoder:
        """Get or create this process's encoder, whose word cache is reused across tasks."""
        state = self.shared.value
        if "encoder" not in state:
            loader = _load_json if self.library == "tokenizers" else _load_sentencepiece
            state["encoder"] = Encoder(*loader(state["content"]))
        return state["encoder"]


class Encoder:
    """Batch encoder that matches the library's token IDs, with no special tokens or truncation.

    If no token can cross a word boundary, a text's IDs are the concatenation of its words' IDs.
    Each distinct word is then encoded once and cached, which is several times faster. Other
    tokenizers fall back to encoding each text in full.

    Args:
        encode_fn: The library's encode function.
        token_lengths: Byte length of each token, by ID. None if tokens may cross word boundaries.
        add_prefix_space: Whether the tokenizer prepends a space to the first word of a text.
    """

    def __init__(
        self,
        encode_fn: Encode,
        token_lengths: np.ndarray | None,
        add_prefix_space: bool,
    ) -> None:
        self._encode = encode_fn
        self._token_bytes = token_lengths
        self._marks_start = add_prefix_space
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids, self._known_offsets = _flatten_with_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all texts and the offsets that delimit each text."""
        texts = texts.cast(pa.binary())
        if self._token_bytes is None:
            return _flatten_with_offsets(self._encode(text.as_py()) for text in texts)
        if self._marks_start:
            prefixed = pc.binary_join_element_wise(b"", texts, b" ")
            texts = pc.if_else(pc.equal(texts, b""), texts, prefixed)

        data, text_offsets = get_bytes_and_offsets(texts)
        is_start = _mark_word_ends(data)
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        indices = self._numbers(
            pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)
        )
        cache = pa.ListArray.from_arrays(
            self._known_offsets.astype(np.int32), self._known_ids
        )
        encoded = cache.take(indices)
        offsets = encoded.offsets.to_numpy()[np.searchsorted(starts, text_offsets)]
        return encoded.values.to_numpy(), offsets.astype(np.int64)

    def _numbers(self, words: pa.Array) -> pa.Array:
        """Return each word's cache index, encoding and caching any new words."""
        if self._known_words.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._known_words = self._known_words[: len(self._known_words) // 2]
            self._known_offsets = self._known_offsets[: len(self._known_words) + 1]
            self._known_ids = self._known_ids[: self._known_offsets[-1]]

        n_cached = len(self._known_words)
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids, offsets = self._encode_words(dict_array.dictionary[n_cached:])
        self._known_words, self._known_ids, self._known_offsets = (
            dict_array.dictionary,
            np.append(self._known_ids, ids),
            np.append(self._known_offsets, len(self._known_ids) + offsets[1:]),
        )
        pa.default_memory_pool().release_unused()
        return dict_array.indices[n_cached:]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks, then split the IDs per word by byte offset."""
        data, word_offsets = get_bytes_and_offsets(words)
        is_chunk_boundary = ~_mark_word_ends(data)[word_offsets]
        is_chunk_boundary[::_WORDS_PER_PHRASE] = True
        ids, _ = self._encode_parts(data, word_offsets[is_chunk_boundary])
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] == len(data):
            return ids, np.searchsorted(token_offsets, word_offsets)
        # Fall back to encoding word by word when a token covers more bytes than its own length,
        # e.g. when SentencePiece encodes a literal U+2581 as a space.
        return self._encode_parts(data, word_offsets)

    def _encode_parts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each byte range as if it appeared mid-text, without an added prefix space."""
        prefix = b"a" if self._marks_start else b""
        n_prefix_tokens = len(self._encode(prefix))
        parts = (prefix + data[start:end].tobytes() for start, end in pairwise(offsets))
        return _flatten_with_offsets(
            self._encode(part)[n_prefix_tokens:] for part in parts
        )


def _flatten_with_offsets(
    sequences: Iterable[list[int]],
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = array("I"), [0]
    for sequence in sequences:
        ids.extend(sequence)
        offsets.append(len(ids))
    return np.array(ids, np.uint32), np.array(offsets)


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a word-end mask: a space or newline after a word, a period or comma after a letter."""
    is_end = np.append(
        (data == 0x20) | (data == 0x0A) | (data == 0x2E) | (data == 0x2C), False
    )
    is_end[0] = False
    ends = np.flatnonzero(is_end)
    prev_bytes = data[ends - 1]
    follows_word = (prev_bytes > 0x20) & ~(
        (prev_bytes > 0x7F) & _IS_UNICODE_SPACE_BYTE[data[ends - 2]]
    )
    is_end[ends] = np.where(data[ends] <= 0x20, follows_word, _IS_LETTER[prev_bytes])
    return is_end


def _load_json(content: bytes) -> tuple[Encode, np.ndarray | None, bool]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: bytes) -> list[int]:
        batch = [text.decode(errors="replace")]
        return tokenizer.encode_batch_fast(batch, add_special_tokens=False)[0].ids

    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_words = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(map(_may_cross_word_boundary, config["added_tokens"]))
    )
    tokens = map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1))
    token_lengths = np.array([len(token or "") for token in tokens])
    return encode, token_lengths if splits_at_words else None, False


def _may_cross_word_boundary(added_token: dict) -> bool:
    flags = (added_token[flag] for flag in ("lstrip", "rstrip", "single_word"))
    return any(flags) or bool(_CROSSES_WORD_BOUNDARY.search(added_token["content"]))


def _load_sentencepiece(content: bytes) -> tuple[Encode, np.ndarray | None, bool]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(text: bytes) -> list[int]:
        return model.encode(text.decode(errors="replace"))

    def get_byte_length(token_id: int, piece: str) -> int:
        if model.is_byte(token_id) or model.is_unknown(token_id):
            return int(model.is_byte(token_id))
        return len(piece.replace("▁", " ").encode())

    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    splits_at_words = (
        model.normalize(" a  ﬁ\t ") == "▁▁a▁▁ﬁ\t▁"
        and "<0x00>" in pieces
        and not any(map(_CROSSES_WORD_BOUNDARY.search, pieces))
    )
    token_lengths = np.array([get_byte_length(*entry) for entry in enumerate(pieces)])
    return encode, token_lengths if splits_at_words else None, True
