"""Detect credentials in text, including inside arbitrarily nested encodings and compression."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.decoders import DecodedLayer, OversizedSpan, decode_inner_layers
from tillhouse.llm.tables import text_or_empty

FINDINGS_TYPE = (
    "array<struct<kind: string, start: long, end: long, layers: array<string>>>"
)

# Secret kind -> (regex, capture group to check, minimum length of that group).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
KINDS = (*_PATTERNS, "unscanned")


class Finding(NamedTuple):
    """A secret's kind, code point span in the original text, and encodings (outermost first)."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


def find_secrets(text_col: str = "text", *, max_expansion: int = 64 << 20) -> Column:
    """Scan each full text for secrets and return a ``FINDINGS_TYPE`` column.

    Findings are sorted by start offset, then in ``KINDS`` order. A plaintext secret has empty
    ``layers``. An encoded secret's span covers the characters that encode it; for compressed
    data, that is the entire compressed payload.

    Null or empty text has no findings. Rows are scanned independently, without a shuffle.

    Args:
        text_col: Name of the text column.
        max_expansion: Guards against decompression bombs. Decoded output is limited to this many
            characters plus 16 times the input length. Anything over the limit is reported as
            ``unscanned`` so that it is never mistaken for clean text.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(FINDINGS_TYPE))

    @arrow_udf(FINDINGS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(
            [scan_text(text, max_expansion) for text in decoded], arrow_type
        )

    return scan(text_or_empty(text_col).cast("binary"))


def scan_text(text: str, max_expansion: int) -> list[Finding]:
    """Scan a text and all of its nested decodable layers for secrets."""
    findings: dict[tuple[str, int, int], Finding] = {}
    decode_budget = max_expansion + 16 * len(text)
    seen: set[tuple[bytes, int, int]] = set()
    worklist = [DecodedLayer(text)]
    while worklist:
        layer = worklist.pop()
        spans = list(_iter_matches(layer.text))
        for inner in decode_inner_layers(layer, lambda: decode_budget):
            if isinstance(inner, OversizedSpan):
                spans.append(("unscanned", inner.start, inner.end))
                continue
            # Deduplicate by content and span: duplicates come from cycles or decoders that commute.
            digest = hashlib.blake2b(inner.text.encode(errors="surrogatepass")).digest()
            layer_key = (digest, *inner.original_span(0, len(inner.text)))
            if layer_key not in seen:
                seen.add(layer_key)
                decode_budget -= len(inner.text)
                worklist.append(inner)
        for kind, start, end in spans:
            finding_key = (kind, *layer.original_span(start, end))
            findings.setdefault(finding_key, Finding(*finding_key, layer.encodings))
    return sorted(
        findings.values(), key=lambda f: (f.start, KINDS.index(f.kind), f.end)
    )


def _iter_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield kind, *match.span()
