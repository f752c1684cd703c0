"""Pre-tokenization: split text into the words that byte-level BPE encodes independently."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

import numpy as np
from tokenizers import Regex, normalizers

# The byte-level pre-tokenizer's pattern and the three Unicode character classes it uses.
SPLIT_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}

_SURROGATES = range(0xD800, 0xE000)
_BASIC_PLANE = 1 << 16
# Batching limits memory use: the tokenizers library needs over 100 bytes per input code point.
_CODE_POINT_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class WordSplitter:
    """A pre-tokenizer with a full Unicode pattern and a much faster equivalent for the Basic Multilingual Plane."""

    general: re.Pattern
    basic: re.Pattern

    def split(self, text: str) -> list[str]:
        """Split the text into words that concatenate back to the original."""
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.basic if is_bmp else self.general).findall(text)


def build_word_splitter() -> WordSplitter:
    """Build a splitter that matches the installed ``tokenizers`` library on every code point.

    Regex engines support different Unicode versions, so the character classes are derived from the library itself.
    """
    classes = {
        name: _get_class_code_points(unicode_class)
        for name, unicode_class in _CLASSES.items()
    }

    def compile_pattern(limit: int) -> re.Pattern:
        return re.compile(
            SPLIT_PATTERN.format(
                **{
                    name: _format_char_ranges(codes[codes < limit])
                    for name, codes in classes.items()
                }
            )
        )

    return WordSplitter(
        compile_pattern(sys.maxunicode + 1), compile_pattern(_BASIC_PLANE)
    )


def _get_class_code_points(unicode_class: str) -> np.ndarray:
    class_filter = normalizers.Replace(Regex(f"[^{unicode_class}]+"), "")
    matches = []
    for start, stop in ((0, _SURROGATES.start), (_SURROGATES.stop, sys.maxunicode + 1)):
        for batch_start in range(start, stop, _CODE_POINT_BATCH_SIZE):
            code_points = np.arange(
                batch_start,
                min(batch_start + _CODE_POINT_BATCH_SIZE, stop),
                dtype="<u4",
            )
            matches.append(
                class_filter.normalize_str(code_points.tobytes().decode("utf-32-le"))
            )
    return np.frombuffer("".join(matches).encode("utf-32-le"), "<u4")


def _format_char_ranges(code_points: np.ndarray) -> str:
    """Format ascending code points as ranges for use inside a regex character class."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(
        f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs
    )
