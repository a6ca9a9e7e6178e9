"""Extract visible text blocks from HTML.

All whitespace in a page is equivalent, so it is first normalized to plain spaces. That frees
tab, CR, LF and the no-break space for use as tag markers: unlike control characters, they
can't collide with the page content.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    conv,
    create_map,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    trim,
    when,
)

from webentities.functions.evaluation import bind

# Elements with no visible text, and inline tags (other than links) that don't end a block.
HIDDEN_ELEMENTS = ("script", "style", "title")
INLINE_TAGS = ("b", "i", "u", "em", "strong", "span", "font")

# Named HTML escapes to decode; all others are left unchanged.
NAMED_ESCAPES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
}

_BLOCK_END = "\n"
_LINK_START = "\t"
_LINK_END = "\r"
_INLINE_BOUNDARY = "\xa0"
_MARKERS = _BLOCK_END + _LINK_START + _LINK_END + _INLINE_BOUNDARY

_TAG_REST = "(?=[ />])[^>]*+>"
_COMMENT = "<!--(?:[^-]++|-(?!->))*+(?:-->)?"
_MARKUP = "(?i)(?=<)(?:{})".format(
    "|".join(
        [
            _COMMENT,
            f"<(?<hidden>{'|'.join(HIDDEN_ELEMENTS)}){_TAG_REST}"
            r"(?:[^<]++|<(?!/\k<hidden>[ />]))*+[^>]*+>?",
            f"</?(?:{'|'.join(INLINE_TAGS)}){_TAG_REST}",
            f"(?<opens><)a{_TAG_REST}",
            f"<(?<closes>/)a{_TAG_REST}",
            "<[/!]?[a-z][^>]*+(?<breaks>>)",
            # No ">" remains, so consume the text in one match instead of retrying at every "<".
            "(?<text><[/!]?[a-z](?:[^<]++|<(?!!--))*+)",
        ]
    )
)

# A single pass allows only one replacement string, so emit a placeholder that encodes the markup type.
_MARKUP_REPLACEMENT = "\t${opens}${closes}${breaks}\r${text}"
_PLACEHOLDER_MARKERS = {
    "\t\r": _INLINE_BOUNDARY,
    "\t>\r": _BLOCK_END,
    "\t/\r": _LINK_END,
    "\t<\r": _LINK_START,
}

_LINK_MARKERS = _LINK_START + _LINK_END
_BLOCK_WITH_WORDS = f"(?<![^{_BLOCK_END}])[ {_LINK_MARKERS}]*+[^{_BLOCK_END}]++"
_WORD_START = f"(?<![^ ])([{_LINK_MARKERS}]*+)[^ ]"
_OUTSIDE_LINKS = rf"(?:\A|{_LINK_END})[^{_LINK_START}]*+"
_TITLE = rf"(?i)\A(?:[^<]++|{_COMMENT}|<(?!title[ />]))*+<title{_TAG_REST}([^<]*+)"


def text_blocks(html: Column) -> Column:
    """Return a page's non-empty text blocks, in order, as ``array<struct<text, n_words, n_linked>>``."""
    marked = regexp_replace(_normalize_whitespace(html), _MARKUP, _MARKUP_REPLACEMENT)
    for placeholder, marker in _PLACEHOLDER_MARKERS.items():
        marked = replace(marked, lit(placeholder), lit(marker))
    # Remove inline boundaries only after decoding, so text split by a tag can't form an escape.
    decoded = _remove_char(_decode_escapes(marked), _INLINE_BOUNDARY)
    return transform(
        regexp_extract_all(decoded, lit(_BLOCK_WITH_WORDS), 0), _measure_block
    )


def page_title(html: Column) -> Column:
    """Return the text of a page's first title element, or an empty string if there is none."""
    return _collapse_spaces(
        _decode_escapes(regexp_extract(_normalize_whitespace(html), _TITLE, 1))
    )


def _measure_block(block: Column) -> Column:
    word_starts = regexp_replace(block, _WORD_START, f"$1{_BLOCK_END}")
    n_linked_starts = _count_occurrences(
        regexp_replace(word_starts, _OUTSIDE_LINKS, ""), _BLOCK_END
    )
    n_linked = when(block.contains(_LINK_START), n_linked_starts).otherwise(0)
    return bind(
        _collapse_spaces(_remove_char(_remove_char(block, _LINK_START), _LINK_END)),
        lambda text: struct(
            text.alias("text"),
            (_count_occurrences(text, " ") + 1).alias("n_words"),
            n_linked.alias("n_linked"),
        ),
    )


def _decode_escapes(text: Column) -> Column:
    """Decode each HTML escape once. Escaped whitespace becomes a plain space."""
    escape_map = create_map(
        *(lit(part) for pair in NAMED_ESCAPES.items() for part in pair)
    )

    def to_char(code_point: Column) -> Column:
        is_scalar = code_point.between(1, 0x10FFFF) & ~code_point.between(
            0xD800, 0xDFFF
        )
        is_space = code_point.isin([ord(marker) for marker in _MARKERS])
        return when(is_space, " ").when(is_scalar, format_string("%c", code_point))

    def decode_segment(segment: Column) -> Column:
        decimal = regexp_extract(segment, "&#0*([0-9]{1,7});", 1)
        hexadecimal = regexp_extract(segment, "&#[xX]0*([0-9A-Fa-f]{1,6});", 1)
        code_point = coalesce(conv(decimal, 10, 10), conv(hexadecimal, 16, 10)).cast(
            "int"
        )
        return coalesce(
            escape_map[segment],
            when(segment.startswith("&#"), bind(code_point, to_char)),
            segment,
        )

    segments = regexp_extract_all(text, lit("[^&]++|&#?[0-9A-Za-z]++;|&"), 0)
    return array_join(transform(segments, decode_segment), "")


def _normalize_whitespace(html: Column) -> Column:
    return regexp_replace(html, f"[{_MARKERS}]", " ")


def _collapse_spaces(text: Column) -> Column:
    return trim(regexp_replace(text, "  +", " "))


def _remove_char(text: Column, character: str) -> Column:
    return replace(text, lit(character))


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return octet_length(text) - octet_length(_remove_char(text, ascii_character))
