"""Decode text one encoding layer at a time, mapping decoded characters to their source offsets."""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote_plus

import zstandard

SpanMap = Callable[[int, int], tuple[int, int]]

# One URL-encoded character: a UTF-8 sequence, a single byte, or a space (+) next to %3D or %3A.
_PERCENT = re.compile(
    r"%(?:[C-Fc-f][0-9A-Fa-f](?:%[89ABab][0-9A-Fa-f]){1,3}|[0-9A-Fa-f]{2})"
    r"|\+(?:(?=%3[ADad])|(?<=%3[ADad].))"
)
_ESCAPE = re.compile(
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|[\"'/nr])"
)
_WIDE_PERCENT = re.compile("%u[0-9A-Fa-f]{4}")
# The null byte between two ASCII characters in UTF-16.
_WIDE_PADDING = re.compile(r"\x00(?<=[ -~].)(?=[ -~])")
_ENTITY = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|quot|apos|amp|colon|equals);"
)
# Full-width ASCII variants and zero-width characters.
_OBFUSCATED_CHARACTER = re.compile("[\uff01-\uff5e\u3000\u200b-\u200d\u2060\ufeff]")
# The number of Base64 characters needed to encode the shortest secret.
_MIN_BASE64_LENGTH = 16
# Lines of 60 or more characters are treated as wrapping onto the next line, as in MIME.
_BASE64 = re.compile(
    rf"[\w+/-]{{{_MIN_BASE64_LENGTH},}}+(?:(?<=[\w+/-]{{60}})\r?\n[\w+/-]++)*+",
    re.ASCII,
)
_LINE_BREAK = re.compile(r"\r?\n")
_READABLE = re.compile(
    rb"[ -~](?:[ -~]{11}|(?:\x00[ -~]){11})|\xef[\xbc\xbd].\xef|\xe2\x80[\x8b-\x8d]",
    re.DOTALL,
)

# Magic bytes and decompressor factory for each compression format.
_DECOMPRESSORS = {
    "gzip": ((b"\x1f\x8b\x08",), lambda: zlib.decompressobj(16 + zlib.MAX_WBITS)),
    "zlib": ((b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"), zlib.decompressobj),
    "bzip2": ((b"BZh",), bz2.BZ2Decompressor),
    "xz": ((b"\xfd7zXZ\x00",), lambda: lzma.LZMADecompressor(memlimit=128 << 20)),
    "zstd": (
        (b"\x28\xb5\x2f\xfd",),
        lambda: zstandard.ZstdDecompressor().decompressobj(),
    ),
}
_FORMAT_BY_MAGIC = {
    magic: name for name, (magics, _) in _DECOMPRESSORS.items() for magic in magics
}
_MAGIC = re.compile(b"|".join(map(re.escape, _FORMAT_BY_MAGIC)))
_BYTES_PER_STEP = 64
_CHARACTERS_PER_CHECKPOINT = 1024


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded text, with the encodings removed to produce it and a span map for each one.

    Invalid UTF-8 bytes are stored in ``text`` as lone surrogates, which preserves binary data.
    """

    text: str
    encodings: tuple[str, ...] = ()
    span_maps: tuple[SpanMap, ...] = ()

    def inner(self, encoding: str, text: str, span_map: SpanMap) -> DecodedLayer:
        """Return the layer produced by one more decoding step."""
        return DecodedLayer(
            text, (*self.encodings, encoding), (*self.span_maps, span_map)
        )

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span in this layer back to its span in the original text."""
        for span_map in reversed(self.span_maps):
            start, end = span_map(start, end)
        return start, end


class OversizedSpan(NamedTuple):
    """A span of a layer whose decoded content would exceed the size limit."""

    start: int
    end: int


def decode_inner_layers(
    layer: DecodedLayer, get_size_limit: Callable[[], int]
) -> Iterator[DecodedLayer | OversizedSpan]:
    """Yield every layer reachable from ``layer`` in one decoding step.

    ``get_size_limit`` returns the maximum number of characters allowed in the next layer.
    """
    for encoding, pattern, decode in (
        (
            "url",
            _PERCENT,
            lambda escape: unquote_plus(escape, errors="surrogateescape"),
        ),
        ("unicode", _ESCAPE, _decode_escape),
        ("unicode", _WIDE_PERCENT, _decode_escape),
        ("unicode", _WIDE_PADDING, lambda _: ""),
        ("unicode", _ENTITY, html.unescape),
        ("unicode", _OBFUSCATED_CHARACTER, _normalize_to_ascii),
    ):
        if pattern.search(layer.text):
            text, span_map = _substitute_with_span_map(layer.text, pattern, decode)
            within_limit = len(text) <= get_size_limit()
            yield (
                layer.inner(encoding, text, span_map)
                if within_limit
                else OversizedSpan(0, len(layer.text))
            )
    for match in _BASE64.finditer(layer.text):
        # Try each alignment: the payload may start anywhere in the match, e.g. after a URL path.
        for shift in range(min(4, len(match[0]) - _MIN_BASE64_LENGTH + 1)):
            if decoded := _decode_base64(match[0][shift:], match.start() + shift):
                within_limit = len(decoded[0]) <= get_size_limit()
                yield (
                    layer.inner("base64", *decoded)
                    if within_limit
                    else OversizedSpan(*match.span())
                )
    if layer.encodings:
        yield from _decompress(layer, get_size_limit)


class _ByteOffsets:
    """Converts between character and byte offsets, using checkpoints to avoid rescanning text."""

    def __init__(self, text: str) -> None:
        self._text = text

    def to_byte(self, position: int) -> int:
        checkpoint, remainder = divmod(position, _CHARACTERS_PER_CHECKPOINT)
        return self._marks[checkpoint] + len(
            _as_bytes(self._text[position - remainder : position])
        )

    def to_character(self, offset: int) -> int:
        return bisect_left(range(len(self._text)), offset, key=self.to_byte)

    @cached_property
    def _marks(self) -> list[int]:
        starts = range(0, len(self._text), _CHARACTERS_PER_CHECKPOINT)
        chunks = (
            self._text[start : start + _CHARACTERS_PER_CHECKPOINT] for start in starts
        )
        return list(accumulate((len(_as_bytes(chunk)) for chunk in chunks), initial=0))


def _decode_escape(escape: str) -> str:
    if escape[2:]:
        return chr(int(escape[2:], 16))
    return {"n": "\n", "r": "\r"}.get(escape[1], escape[1])


def _normalize_to_ascii(character: str) -> str:
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else ""


def _as_text(data: bytes) -> str:
    return data.decode(errors="surrogateescape")


def _as_bytes(text: str) -> bytes:
    try:
        return text.encode(errors="surrogateescape")
    except UnicodeEncodeError:
        return text.encode(errors="replace")


def _substitute_with_span_map(
    text: str, pattern: re.Pattern, decode: Callable[[str], str]
) -> tuple[str, SpanMap]:
    """Replace each match with at most one character, returning the new text and its span map."""
    new_starts, new_ends, old_starts, old_ends = (array("q", [0]) for _ in range(4))

    def replace(match: re.Match) -> str:
        character = decode(match[0])
        new_starts.append(new_ends[-1] + match.start() - old_ends[-1])
        new_ends.append(new_starts[-1] + len(character))
        old_starts.append(match.start())
        old_ends.append(match.end())
        return character

    def get_source_span(position: int) -> tuple[int, int]:
        index = bisect_right(new_starts, max(position, 0)) - 1
        if position < new_ends[index]:
            return old_starts[index], old_ends[index]
        old_position = old_ends[index] + position - new_ends[index]
        return old_position, old_position + 1

    return pattern.sub(replace, text), lambda start, end: (
        get_source_span(start)[0],
        get_source_span(end - 1)[1],
    )


def _decode_base64(encoded: str, offset: int) -> tuple[str, SpanMap] | None:
    """Decode standard or URL-safe Base64, with or without padding.

    Return None if the result is neither readable nor compressed, as the input is then most likely
    just a long word.
    """
    digits = encoded.replace("\n", "").replace("\r", "")
    data = base64.urlsafe_b64decode(
        digits[: len(digits) - (len(digits) % 4 == 1)] + "=="
    )
    if not (_MAGIC.search(data) or _READABLE.search(data)):
        return None
    text = _as_text(data)
    _, line_break_map = _substitute_with_span_map(encoded, _LINE_BREAK, lambda _: "")
    offsets = _ByteOffsets(text)

    def span_map(start: int, end: int) -> tuple[int, int]:
        start = offsets.to_byte(start)
        end = offsets.to_byte(end)
        start, end = line_break_map(start * 4 // 3, -(-end * 4 // 3))
        return offset + start, offset + end

    return text, span_map


def _decompress(
    layer: DecodedLayer, get_size_limit: Callable[[], int]
) -> Iterator[DecodedLayer | OversizedSpan]:
    """Find and decompress every compressed stream in a layer, at any offset.

    Magic bytes can also occur by chance, so a corrupt stream is accepted only at the start of the
    layer or immediately after another stream.
    """
    data = _as_bytes(layer.text)
    offsets = _ByteOffsets(layer.text)
    position = last_end = 0
    while magic := _MAGIC.search(data, position):
        encoding = _FORMAT_BY_MAGIC[magic[0]]
        start = magic.start()
        decompressor = _DECOMPRESSORS[encoding][1]()
        content, bytes_read, is_corrupt = _inflate(
            decompressor, memoryview(data)[start:], get_size_limit()
        )
        position = start + max(bytes_read - is_corrupt * _BYTES_PER_STEP, 1)
        if content and (start == last_end or not is_corrupt):
            last_end = start + bytes_read
            span = offsets.to_character(start), offsets.to_character(last_end)
            if len(content) > get_size_limit():
                yield OversizedSpan(span[0], len(layer.text))
                return
            yield layer.inner(encoding, _as_text(content), lambda *_, span=span: span)


def _inflate(
    decompressor, data: memoryview, size_limit: int
) -> tuple[bytearray, int, bool]:
    """Decompress a stream; return its content, the bytes consumed and whether it is corrupt.

    Input is fed in small chunks to stop decompression bombs early and to recover the valid prefix
    of a corrupt stream.
    """
    content, bytes_read = bytearray(), 0
    while (
        bytes_read < len(data) and len(content) <= size_limit and not decompressor.eof
    ):
        chunk = data[bytes_read : bytes_read + _BYTES_PER_STEP]
        bytes_read += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except (zlib.error, lzma.LZMAError, zstandard.ZstdError, OSError):
            return content, bytes_read, True
    return content, bytes_read - len(decompressor.unused_data), False
