"""Classification of Unicode 16 code points as letters, numbers or whitespace."""

import sys
import unicodedata
from functools import cache

import numpy as np

from flatmarket.llm.kernels.pretokenize import LETTER, NUMBER, OTHER, SPACE

# Code points with the White_Space property.
_WHITE_SPACE = "0009-000D 0020 0085 00A0 1680 2000-200A 2028-2029 202F 205F 3000"
# Letters and numbers added in Unicode 16, which ``unicodedata`` lacks before Python 3.14.
_NEW_LETTERS = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0
"""
_NEW_NUMBERS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"


@cache
def codepoint_classes() -> np.ndarray:
    """Return a lookup table that maps each code point to its pre-tokenizer character class."""
    class_by_category = {"L": LETTER, "N": NUMBER}
    categories = (
        unicodedata.category(chr(codepoint))[0]
        for codepoint in range(sys.maxunicode + 1)
    )
    classes = np.fromiter(
        (class_by_category.get(category, OTHER) for category in categories), np.uint8
    )
    for char_class, ranges in (
        (SPACE, _WHITE_SPACE),
        (LETTER, _NEW_LETTERS),
        (NUMBER, _NEW_NUMBERS),
    ):
        for bounds in (hex_range.split("-") for hex_range in ranges.split()):
            classes[int(bounds[0], 16) : int(bounds[-1], 16) + 1] = char_class
    return classes
