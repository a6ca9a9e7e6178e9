"""Sentence splitting, tokenization and word features.

All repetitions in the patterns are possessive. Java matches them iteratively, so long words or
sentences can't overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
)

SPACE = r" \t\r\n\xa0"
NUMBER = r"[0-9]++(?:[.,:/-][0-9]++)*+"
WORD = r"\p{L}[\p{L}\p{M}0-9]*+(?:['-][\p{L}\p{M}0-9]++)*+"

_TOKEN = f"{WORD}|{NUMBER}|[^{SPACE}]"
_SENTENCE = rf"(?=[^{SPACE}])(?:[^\n.!?]++|[.!?](?![{SPACE}]))*+[.!?]?"

# Word shape symbols for non-uppercase letters, uppercase letters and digits.
SHAPE_CLASSES = {r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]+": "x", r"\p{Lu}+": "X", "[0-9]+": "d"}


def sentences(text: Column) -> Column:
    """Split text into non-blank sentences, each ending at a line feed or at ``.!?`` followed by whitespace."""
    return regexp_extract_all(text, lit(_SENTENCE), 0)


def tokens(sentence: Column) -> Column:
    """Tokenize a sentence into words, numbers and other single non-whitespace characters."""
    return regexp_extract_all(sentence, lit(_TOKEN), 0)


def word_shape(word: Column) -> Column:
    """Return a word's shape with consecutive repeats collapsed: ``Ab-12`` becomes ``Xx-d``."""
    for pattern, symbol in SHAPE_CLASSES.items():
        word = regexp_replace(word, pattern, symbol)
    return regexp_replace(word, r"(?s)(.)(?=\1)", "")


def lexicon_form(word: Column) -> Column:
    """Normalize a word for cluster lexicon lookup: lowercase it and replace every digit with 9."""
    return regexp_replace(lower(word), "[0-8]", "9")


def prefixes(word: Column, max_length: int) -> Column:
    """Return a word's prefixes of 1 to ``max_length`` characters, shortest first."""
    return _limit_to_word_length(
        word, [substring(word, 1, size) for size in range(1, max_length + 1)]
    )


def suffixes(word: Column, max_length: int) -> Column:
    """Return a word's suffixes of 1 to ``max_length`` characters, shortest first."""
    return _limit_to_word_length(
        word, [substring(word, -size, size) for size in range(1, max_length + 1)]
    )


def _limit_to_word_length(word: Column, affixes: list[Column]) -> Column:
    return F.slice(array(*affixes), 1, length(word))
