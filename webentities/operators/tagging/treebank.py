"""Tokenisation following the Penn Treebank conventions, on which newswire taggers are trained.

Unlike in the plain tokeniser, abbreviations keep their full stop and end a sentence only before
a common sentence starter, contractions are split in two, URLs and email addresses remain single tokens,
and quotes, brackets, dashes and British spellings are normalised.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from webentities.functions.tokens import NUMBER, SPACE

# Abbreviations that precede a name or an example.
TITLES = tuple(
    "Mr. Mrs. Ms. Dr. Prof. St. Mt. Gen. Col. Lt. Sgt. Capt. Gov. Sen. Rep. Rev. Hon. vs. cf. e.g.".split()
)

# Company suffixes, months and other abbreviations that may end a sentence.
ABBREVIATIONS = tuple(
    "Sr. Jr. Inc. Corp. Co. Ltd. Bros. Dept. Univ. Ave. Blvd. Rd. Ph.D. etc. approx. "
    "Jan. Feb. Mar. Apr. Jun. Jul. Aug. Sep. Sept. Oct. Nov. Dec.".split()
)

# Words that often start a sentence and are seldom part of a name.
SENTENCE_STARTERS = tuple(
    "A An At But He However I If In It On She That The Then There These They This We When You".split()
)

# Rules are embedded in the query plan, so the size of a rules table is capped.
MAX_RULES = 50_000

# Treebank replacements for brackets, quotes, dashes and ellipses.
PUNCTUATION = {
    "(": "-LRB-",
    ")": "-RRB-",
    "[": "-LSB-",
    "]": "-RSB-",
    "{": "-LCB-",
    "}": "-RCB-",
    "“": "``",
    "«": "``",
    "”": "''",
    "»": "''",
    '"': "''",
    "‘": "`",
    "–": "--",
    "—": "--",
    "…": "...",
}

# Whole-word regexes for British spellings, mapped to their American replacements.
AMERICAN_SPELLINGS = {
    "([Aa]rm|[Bb]ehavi|[Cc]ol|[Ee]ndeav|[Ff]av|[Ff]lav|[Hh]arb|[Hh]on|[Hh]um|[Ll]ab|[Nn]eighb"
    "|[Rr]um|[Tt]um|[Vv]ap)our([a-z]*)": "$1or$2",
    "([Cc]ent|[Ff]ib|[Kk]ilomet|[Ll]it|[Mm]et|[Tt]heat)re(s?)": "$1er$2",
    "([Dd]efen|[Ll]icen|[Oo]ffen|[Pp]reten)ce(s?)": "$1se$2",
    "([Aa]polog|[Aa]uthor|[Cc]ritic|[Oo]rgan|[Pp]rivat|[Rr]eal|[Rr]ecogn|[Ss]pecial)is"
    "(e[sdr]?|ing|ations?)": "$1iz$2",
    "([Aa]nal|[Pp]aral)ys(ed?|ing)": "$1yz$2",
    "([Cc]ancel|[Ll]abel|[Mm]odel|[Tt]ravel)l(ed|ing|ers?)": "$1$2",
    "([Pp]rogram)me(s?)": "$1$2",
    "([Gg]r)ey(s?)": "$1ay$2",
}
_MIN_BRITISH_WORD_LENGTH = len("grey")

_LETTER = r"[\p{L}\p{M}0-9]"
_CLITIC = rf"(?i:n['’]t|['’](?:s|m|d|re|ve|ll))(?!{_LETTER})"
_WORD_PART = rf"(?:(?!{_CLITIC}){_LETTER})++"
_ADDRESS_PART = rf"""[^{SPACE}<>"”()\[\]{{}}.,;:!?]"""
_WEB_ADDRESS = rf"(?:https?://|www\.)(?:[.,;:!?]*+{_ADDRESS_PART}++)++"
_MAIL_ADDRESS = r"\w[\w.+-]{0,63}+@[\w-]++(?:\.[\w-]++)++"
_CONTRACTION_PREFIX = rf"(?i:can(?=not(?!{_LETTER}))|(?:gon|wan)(?=na(?!{_LETTER})))"

_INITIALS = r"(?:\p{L}\.){2,}+|\p{Lu}\."
_NUMBER_SIGN = r"Nos?\.(?=[ \xa0]?[0-9])"

_CLOSING_PUNCTUATION = r"""["'”’»)\]}]*+"""
_SENTENCE_END = rf"[.!?]++{_CLOSING_PUNCTUATION}"
_SENTENCE_CONTINUES = rf"(?=[^{SPACE}]|[ \t\xa0]++\p{{Ll}})"
_AT_OPENING = rf"(?<![^{SPACE}(\[{{“])"


def collect_rules(table: DataFrame) -> list[Row]:
    """Collect rules sorted by ``entry``, deduplicated on ``kind`` and ``entry`` by keeping the minimum ``replacement``."""
    rows = (
        table.groupBy("kind", "entry")
        .agg(F.min("replacement"))
        .orderBy("entry")
        .take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"A table of text rules may hold at most {MAX_RULES}.")
    return rows


@dataclass(frozen=True)
class TextRules:
    """Word lists for the tokeniser. Abbreviations include their full stops, and initials are always recognised.

    Attributes:
        titles: Abbreviations that never end a sentence. These take precedence over ``abbreviations``.
        abbreviations: Abbreviations that end a sentence when followed by one of the ``openers``.
        openers: Words that often start a sentence.
        spellings: Word replacements, applied once per token. If ``None``, built-in patterns convert British spellings.
    """

    titles: Sequence[str] = TITLES
    abbreviations: Sequence[str] = ABBREVIATIONS
    openers: Sequence[str] = SENTENCE_STARTERS
    spellings: Mapping[str, str] | None = None

    @classmethod
    def of(cls, table: DataFrame) -> "TextRules":
        """Build the rules from a table; see :func:`collect_rules`."""
        rows = collect_rules(table)
        word_lists = (
            [row.entry for row in rows if row.kind == kind]
            for kind in ("title", "abbreviation", "opener")
        )
        return cls(
            *word_lists,
            {
                entry: replacement
                for kind, entry, replacement in rows
                if kind == "spelling" and replacement
            },
        )

    def respelled(self, token: Column) -> Column:
        """Normalise a token to its Treebank form."""
        normalised = replace(token, lit("’"), lit("'"))
        if self.spellings is None:
            american = _to_american_spelling(normalised)
        else:
            # A map lookup is a linear scan, so filter out most tokens with a single regex first.
            american = when(
                normalised.rlike(rf"\A{_build_trie_pattern(self.spellings)}\z"),
                _constant_map(self.spellings)[normalised],
            )
        return coalesce(
            when(length(token) == 1, _constant_map(PUNCTUATION)[token]),
            american,
            normalised,
        )

    def sentences(self, text: Column) -> Column:
        """Split text into an array of sentences."""
        starter = rf"""[ \t\xa0]++["'“‘«(\[]*+{_build_trie_pattern(self.openers)}(?!\.|{_LETTER})"""
        final_abbrev = rf"(?!{_build_trie_pattern(self.titles)})(?>{self._keeps_stop}){_CLOSING_PUNCTUATION}(?={starter})"
        body = rf"(?!{final_abbrev})(?:{self._keeps_stop}|{_LETTER}++|[^\n.!?]|{_SENTENCE_END}{_SENTENCE_CONTINUES})"
        plain_word = rf"{_LETTER}*+ "
        return regexp_extract_all(
            text,
            lit(
                rf"(?=[^{SPACE}])(?:{plain_word}|{body})*+(?:{final_abbrev}|{_SENTENCE_END})?"
            ),
            0,
        )

    def tokens(self, sentence: Column) -> Column:
        """Split a sentence into an array of tokens, without normalising them."""
        # Patterns are tried in order. The first is only a fast path for the common case: a plain word before a space.
        patterns = (
            rf"(?!{_CONTRACTION_PREFIX})\p{{L}}++(?= )",
            _WEB_ADDRESS,
            _MAIL_ADDRESS,
            self._keeps_stop,
            rf"(?<={_LETTER}){_CLITIC}",
            _CONTRACTION_PREFIX,
            r"\p{Lu}++&\p{Lu}++",
            rf"(?:{NUMBER}|\p{{L}})(?:{_WORD_PART}|(?!{_CLITIC})['’-]{_WORD_PART})*+",
            r"\.{3,}+|-{2,}+|[!?]++",
            f"[^{SPACE}]",
        )
        return regexp_extract_all(
            sentence, lit(f"(?=[^{SPACE}])(?:{'|'.join(patterns)})"), 0
        )

    @property
    def _keeps_stop(self) -> str:
        abbreviations = (
            entry
            for entry in (*self.titles, *self.abbreviations)
            if not re.fullmatch(r"([A-Z]\.)+", entry)
        )
        return f"{_build_trie_pattern(abbreviations)}|{_NUMBER_SIGN}|{_INITIALS}"


def split_treebank_sentences(
    texts: DataFrame, rules: TextRules = TextRules()
) -> DataFrame:
    """Split ``text`` into one row per sentence.

    Replaces ``text`` with ``sent_no``, the normalised ``tokens``, and ``originals`` (the tokens before normalisation).
    """
    exploded = texts.select(
        "*", posexplode(rules.sentences(col("text"))).alias("sent_no", "sentence")
    )
    sentences = exploded.withColumn("originals", rules.tokens(col("sentence")))
    # An opening straight quote can only be identified by the preceding character, so convert it before tokenising.
    smart_quoted = regexp_replace("sentence", f'{_AT_OPENING}"', "“")
    smart_quoted = regexp_replace(smart_quoted, f"{_AT_OPENING}'", "‘")
    has_opening_quote = col("sentence").rlike(f"[\"'](?<={_AT_OPENING}.)")
    tokens = transform(
        when(has_opening_quote, rules.tokens(smart_quoted)).otherwise(col("originals")),
        rules.respelled,
    )
    return sentences.withColumn("tokens", tokens).drop("text", "sentence")


def _to_american_spelling(token: Column) -> Column:
    """Return the American spelling of a British word, or null for any other token."""
    american = token
    for pattern, replacement in AMERICAN_SPELLINGS.items():
        american = regexp_replace(american, rf"\A{pattern}\z", replacement)
    is_british = (length(token) >= _MIN_BRITISH_WORD_LENGTH) & token.rlike(
        rf"\A(?:{'|'.join(AMERICAN_SPELLINGS)})\z"
    )
    return when(is_british, american)


def _build_trie_pattern(entries: Iterable[str]) -> str:
    """Build a regex that matches the longest entry. Entries are nested by common prefix so that mismatches fail fast."""
    entries = sorted(set(entries), reverse=True)
    suffixes_by_prefix = defaultdict(list)
    if len(entries) == 1:
        return re.escape(entries[0])
    for entry in entries:
        suffixes_by_prefix[entry[:1]].append(entry[1:])
    branches = [
        re.escape(prefix) + _build_trie_pattern(suffixes) if prefix else ""
        for prefix, suffixes in suffixes_by_prefix.items()
    ]
    return (
        branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches or ['(?!)'])})"
    )


def _constant_map(mapping: Mapping[str, str]) -> Column:
    return from_json(lit(json.dumps(mapping)), "map<string, string>")
