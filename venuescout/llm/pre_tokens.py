"""Pre-tokenize text with a vocabulary's regex, using the same character classes as the tokenizer libraries.

The `regex` package adopts new Unicode versions before those libraries, which still treat newly added letters and
digits as unassigned. A model's token ids must not depend on which implementation split the text.
"""

from __future__ import annotations

import sys

import regex
from tokenizers import Regex, normalizers

# A code point that Unicode will never assign.
_UNASSIGNED = 0xFFFF
_UNICODE_PLANE_SIZE = 1 << 16


def _too_new() -> dict[int, int]:
    """Build a translation table mapping letters and digits recognized only by `regex` to `_UNASSIGNED`."""
    drop_known = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str
    planes = (
        "".join(map(chr, range(start, start + _UNICODE_PLANE_SIZE)))
        for start in range(0, sys.maxunicode, _UNICODE_PLANE_SIZE)
    )
    runs = (run for plane in planes for run in regex.findall(r"[\p{L}\p{N}]+", plane))
    return {
        ord(character): _UNASSIGNED for run in runs for character in drop_known(run)
    }


class PreTokenizer:
    """Splits text into pre-tokens, one per match of `pattern`."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)
        self._too_new = _too_new()

    def split(self, fragment: bytes) -> list[bytes]:
        """Split a UTF-8 text fragment into pre-tokens."""
        text = fragment.decode()
        masked_text = text if text.isascii() else text.translate(self._too_new)
        return [
            text[match.start() : match.end()].encode()
            for match in self._pattern.finditer(masked_text)
        ]
