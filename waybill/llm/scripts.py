"""Unicode script detection and word extraction with hashed word and trigram features."""

import unicodedata
from typing import NamedTuple

import numpy as np

from waybill.llm.tasks import sizes_to_offsets

# The Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "oriya": [(0x0B00, 0x0B7F)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
}
# A mixed-script word takes whichever script is listed last, so kanji with kana count as Japanese.
SCRIPTS = ("combining mark", "other", *SCRIPT_RANGES)
SCRIPT_SHIFT = 24
LETTERS_END = 0x40000
HASH_BITS = 17


class Words(NamedTuple):
    """Words of a batch of texts, as parallel arrays. A word is a run of letters and their marks."""

    text_offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    spellings: np.ndarray
    trigrams: np.ndarray


def build_letter_table() -> np.ndarray:
    """Map code points to their bit-packed script and lowercase form, or 0 if not part of a word."""
    scripts = np.full(LETTERS_END, SCRIPTS.index("other"), np.uint32)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            scripts[first : last + 1] = SCRIPTS.index(name)
    characters = list(map(chr, range(LETTERS_END)))
    categories = np.array(list(map(unicodedata.category, characters)), "U1")
    lowercase = np.array(list(map(str.lower, characters)), "U1").view(np.uint32)
    return np.select(
        [categories == "L", categories == "M"],
        [scripts << SCRIPT_SHIFT | lowercase, lowercase],
    )


def extract_words(texts: list[str], letter_table: np.ndarray) -> Words:
    """Extract the words of ``texts`` using a lookup table from ``build_letter_table``.

    ``text_offsets`` delimits each text's words, and ``starts`` holds code point offsets within the
    text. ``spellings`` has one hash per word; ``trigrams`` has one per letter, covering that letter
    and both its neighbours.
    """
    joined = "\n".join(["", *texts, ""])
    letters = letter_table.take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
    )
    in_word = letters != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    trigrams = ((letters[:-2] * 8191 + letters[1:-1]) * 8191 + letters[2:])[
        in_word[1:-1]
    ]
    trigrams = _mix_hash(trigrams)
    word_hashes = _mix_hash(
        np.add.reduceat(trigrams, sizes_to_offsets(lengths)[:-1], dtype=np.uint32)
    )

    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    text_offsets = np.searchsorted(starts, text_starts)
    return Words(
        text_offsets,
        starts - np.repeat(text_starts[:-1], np.diff(text_offsets)),
        lengths,
        (np.maximum.reduceat(letters, starts) >> SCRIPT_SHIFT).astype(np.intp),
        (word_hashes >> 32 - HASH_BITS).astype(np.intp),
        (trigrams >> 32 - HASH_BITS).astype(np.intp),
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * np.uint32(0x9E3779B1)
    return (values ^ values >> 15) * np.uint32(0x85EBCA6B)
