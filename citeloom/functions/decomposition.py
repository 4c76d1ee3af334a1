"""Unicode canonical decomposition (NFD) as a Spark expression, with lookup tables built from `unicodedata`.

Calling a Java normaliser via reflection would be shorter, but Spark treats such calls as non-deterministic, which
blocks predicate pushdown.
"""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.values import let

# The Combining Diacritical Marks block, used by Latin, Greek and Cyrillic letters.
_ACCENTS = range(0x0300, 0x0370)

# A Hangul syllable's code point encodes its leading consonant, vowel and optional trailing consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_LEADING_JAMO = range(0x1100, 0x1113)
_VOWEL_JAMO = range(0x1161, 0x1176)
_TRAILING_JAMO = range(0x11A8, 0x11C3)

# Combining class n is encoded as the character at code point _CLASS_ZERO + n.
_CLASS_ZERO = 0x0100


@cache
def _build_decomposition_map() -> dict[str, str]:
    """Map each precomposed character to its NFD form without accents. Hangul is decomposed algorithmically instead."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    )
    drop_accents = dict.fromkeys(_ACCENTS)
    nfd_by_char = {
        c: unicodedata.normalize("NFD", c).translate(drop_accents)
        for c in decomposable
        if ord(c) not in _HANGUL_SYLLABLES
    }
    return {char: nfd for char, nfd in nfd_by_char.items() if nfd not in ("", char)}


@cache
def _combining_marks() -> str:
    """Return all characters with a non-zero combining class, in code point order."""
    return "".join(filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1))))


def _regex_char_class(sorted_chars: str) -> str:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted_chars), lambda pair: ord(pair[1]) - pair[0]
        )
    )
    return "[" + "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs) + "]"


def _decompose_hangul(syllable: Column) -> Column:
    def get_jamo(code_points: range, index: Column) -> Column:
        return F.substring(
            F.lit("".join(map(chr, code_points))), index.cast("int") + 1, 1
        )

    syllable_index = F.ascii(syllable) - _HANGUL_SYLLABLES.start
    trailing_count = len(_TRAILING_JAMO) + 1
    lv_index = F.floor(syllable_index / trailing_count)
    trailing_index = syllable_index % trailing_count
    trailing_jamo = F.when(
        trailing_index > 0, get_jamo(_TRAILING_JAMO, trailing_index - 1)
    )
    return F.concat_ws(
        "",
        get_jamo(_LEADING_JAMO, lv_index / len(_VOWEL_JAMO)),
        get_jamo(_VOWEL_JAMO, lv_index % len(_VOWEL_JAMO)),
        trailing_jamo,
    )


def _decompose(text: Column, decompositions: dict[str, str]) -> Column:
    lookup = F.str_to_map(F.lit(",".join(map(":".join, decompositions.items()))))

    def decompose_char(char: Column) -> Column:
        is_syllable = char.between(
            chr(_HANGUL_SYLLABLES[0]), chr(_HANGUL_SYLLABLES[-1])
        )
        return F.coalesce(
            F.when(is_syllable, _decompose_hangul(char)), lookup[char], char
        )

    return F.array_join(F.transform(F.split(text, ""), decompose_char), "")


def _apply_canonical_order(text: Column) -> Column:
    """Stable-sort the combining marks after each base character by combining class."""
    encoded_classes = "".join(
        chr(_CLASS_ZERO + unicodedata.combining(mark)) for mark in _combining_marks()
    )

    def with_sort_key(char: Column, index: Column) -> Column:
        class_or_empty = F.replace(
            F.translate(char, _combining_marks(), encoded_classes), char
        )
        return F.struct(
            class_or_empty.alias("rank"), index.alias("place"), char.alias("character")
        )

    def sort_cluster(cluster: Column) -> Column:
        return F.sort_array(F.transform(F.split(cluster, ""), with_sort_key))[
            "character"
        ]

    clusters = F.regexp_extract_all(
        text, F.lit(f"(?s).{_regex_char_class(_combining_marks())}*"), 0
    )
    return F.array_join(F.flatten(F.transform(clusters, sort_cluster)), "")


def strip_accents(text: Column) -> Column:
    """Normalise text to NFD and remove the accents U+0300 to U+036F. Null input returns null.

    Latin, Greek and Cyrillic need one lookup per letter. Only strings with other characters take the slower path
    of being split into character arrays.
    """
    single_char_map = {
        char: nfd for char, nfd in _build_decomposition_map().items() if len(nfd) == 1
    }
    multi_char_map = {
        char: nfd for char, nfd in _build_decomposition_map().items() if len(nfd) > 1
    }
    slow_path_pattern = (
        f"[{min(*multi_char_map, *_combining_marks())}-\\x{{{sys.maxunicode:X}}}]"
    )

    def decompose_remaining(translated: Column) -> Column:
        return F.when(
            translated.rlike(slow_path_pattern),
            _apply_canonical_order(_decompose(translated, multi_char_map)),
        ).otherwise(translated)

    decomposed = let(
        F.translate(text, "".join(single_char_map), "".join(single_char_map.values())),
        decompose_remaining,
    )
    return F.regexp_replace(
        decomposed, _regex_char_class("".join(map(chr, _ACCENTS))), ""
    )
