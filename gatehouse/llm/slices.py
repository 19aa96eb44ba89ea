"""Split long texts into slices for incremental processing within a task.

A text's words or n-grams use many times more memory than the text itself. Counting them one slice
at a time gives the same totals with memory use that is independent of text length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

SLICE_BYTES = 1 << 16

_WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


def iter_text_slices(text: bytes) -> Iterator[bytes]:
    """Yield text slices, split at the first ASCII whitespace after every ``SLICE_BYTES`` bytes."""
    start = 0
    while match := _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
