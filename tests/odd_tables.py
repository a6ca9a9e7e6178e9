"""Small edge-case tables that exercise every job with nulls, duplicates, ties and malformed input.

All data is synthetic, including the names, the sites, and the corrupted bytes and text.
Hand-picked cases are followed by random combinations of edge-case fragments, generated from a fixed seed.
"""

import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import LABELS
from tests.support import gzip_members, html_response, warc_record

SUNDAY_NIGHT = datetime(2024, 3, 10, 23, 30, tzinfo=timezone.utc)

_INSTANT = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys(["modified_at", "fetched_at", "loaded_at"], _INSTANT),
    **dict.fromkeys(
        ["record_id", "record_no", "page_id", "text_id", "doc_id", "capture_id"],
        pa.int64(),
    ),
    **dict.fromkeys(
        ["sent_no", "tok_no", "weight", "priority", "cluster_no"], pa.int32()
    ),
    **dict.fromkeys(["content", "body"], pa.binary()),
    "features": pa.list_(pa.float64()),
    "headers": pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
}
_COLUMNS = {
    "archive_files": "file_path modified_at content",
    "archive_records": "record_id file_name record_no fetched_at record_type target_uri headers body",
    "html_pages": "page_id url fetched_at html",
    "pages": "page_id url html",
    "page_texts": "text_id url fetched_at text",
    "news_pages": "page_id url fetched_at html",
    "news_texts": "text_id url fetched_at text",
    "text_rules": "kind entry replacement",
    "documents": "doc_id text source",
    "labeled_tokens": "doc_id subset sent_no tok_no word answer",
    "entity_mentions": "capture_id host fetched_at loaded_at sent_no tok_no token label",
    "count_lines": "folder line_text",
    "site_factors": "host features",
    "entity_factors": "token label features",
    "tagger_weights": "feature label weight",
    "gazetteer": "token label priority",
    "word_clusters": "word cluster_no",
}

URLS = [
    *(
        "http://a.example/x",
        "https://A.example",
        "http://user@b.example:8080/?q[]=1#top",
        "//c.test.",
    ),
    *(
        "http://[2001:db8::1]:81/",
        "http://192.0.2.7/café",
        "http://a.example:/",
        "http://7",
        None,
    ),
    *(
        "http://a_b.example/",
        "http://a.example/x y",
        "http://a.example:web/",
        "http://a.example/50%",
    ),
    *(
        "http://a.example/[1]",
        "http://a.example/#a#b",
        "http://bü.example/",
        "http://a.7b/",
        "a.example/x",
    ),
    *(
        "dns:a.example",
        "http://-a.example/",
        "http://256.1.1.1/",
        "http:///x",
        "",
        "http://a.example/\xa0",
    ),
    *("http://a.example:99999999999/", "http://[fe80::1%eth0]/"),
]
WORDS = [
    *(
        "Ada",
        "ada",
        "Lovel",
        "Aa",
        "BB",
        "Zoé",
        "Zoé",
        "𐐀𐐨",
        "Ｚ",
        "ǅem",
        "中文",
        "O'Neil",
        "x-ray",
    ),
    *(
        "said",
        "in",
        "May",
        "may",
        "Friday",
        "percent",
        "$",
        "€",
        "%",
        ",",
        ")",
        '"',
        "😀",
        "٣",
        "A1",
    ),
    *("5", "1,200.50", "2024-03-10", "9:30", "12:30:45", "1/2", "null"),
]
HOSTS = ["a.example", "A.example", "Aa.test", "BB.test", "𐐀.test", "Ｚ.test", "", None]

_TEXT_PIECES = [
    *WORDS,
    *[" "] * 30,
    ". ",
    ".",
    "! ",
    "?",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "-",
    "'",
    " ",
    "\x00",
]
_HTML_PIECES = [
    *(
        "<p>",
        "</P>",
        "<br/>",
        "<div\nclass='x'>",
        "<!DOCTYPE html>",
        "<abbr>",
        "<b-box>",
        "</script>",
    ),
    *(
        "<a href='/'>",
        "<A>",
        "</a>",
        "</a >",
        "<b>",
        "</B>",
        "<span title='<!--'>",
        "<!-- <p> -->",
        "<!---->",
    ),
    *(
        "<script>'</p><!--'</SCRIPT >",
        "<style>p>a{}</style>",
        "<title>Ada</title>",
        "<scripts>",
        "< ",
        "<3",
        ">",
    ),
    *(
        "&amp;",
        "&amp;lt;",
        "&#38;amp;",
        "&lt;p&gt;",
        "&nbsp;",
        "&#10;",
        "&#x9;",
        "&#xA0;",
        "&#0065;",
        "&#X41;",
    ),
    *(
        "&#128512;",
        "&#0;",
        "&#xD800;",
        "&#1114112;",
        "&#99999999999;",
        "&#xFEFF;",
        "&bogus;",
        "&AMP;",
    ),
    *(
        "&am",
        "p;",
        "&",
        "&copy;",
        "&middot;",
        "&quot;",
        "\x01",
        "\x85",
        " ",
        "\t",
        "\r\n",
        "\xa0",
        "$1",
    ),
    *[" "] * 8,
    *(
        "Ada",
        "Zoé said ",
        " one two three four five ",
        "Ada Lovel paid $5 in May . " * 3,
    ),
]
_HEADER_LINES = [
    *(
        b"Content-Type: text/html",
        b"content-type:text/html; charset=ISO-8859-1",
        b"Content-Type: TEXT/HTML",
    ),
    *(
        b"Content-Type : text/html;charset='Windows-1252'\t",
        b"Content-Type: text/html; charset=none",
    ),
    *(
        b"Content-Length: 3",
        b"content-length: 0",
        b"Content-Length: 99999999999999999999",
        b"Content-Length: -1",
    ),
    *(
        b"Content-Length: 000000000000000000002",
        b"Transfer-Encoding: chunked",
        b"Content-Encoding: GZIP",
    ),
    *(
        b"transfer-encoding: gzip ,\tChunked",
        b"Transfer-Encoding: chunked, gzip",
        b"X-Empty:",
        b"X-Time: 9:30",
    ),
    *(
        b"\t folded: on ",
        b" ",
        b"X-Latin: caf\xe9\x85\xa0",
        b"X-Return: a\rb\r",
        b": nameless",
    ),
]
_CONTENTS = [
    *(
        b"",
        b"abcdef",
        b"caf\xe9 \x80\x81",
        b"\xef\xbb\xbfcaf\xc3\xa9",
        b"\xed\xa0\x80\xf0\x9f\x98",
        b"\r\n\r\n",
    ),
    *(
        b"<meta charset=iso-8859-1>\xe9",
        b"charset= charset=iso-8859-1\xe9",
        b" " * 1007 + b"charset=iso-8859-1",
    ),
    *(
        b"3\r\nabc\r\n0\r\n\r\n",
        b"A;x=1\r\n0\r\n\r\n1\r\n\xff\r\r\n02\r\n\n\n\r\n00;end\r\nX: y\r\n",
        b"0\r\n",
        b"0",
    ),
    *(
        b"3\r\nabcd\r\n0\r\n\r\n",
        b"3\r\nab\r\n0\r\n\r\n",
        b"3\nabc\n0\n\n",
        b"3\r\nabc\r\n",
        b"f" * 20 + b"\r\n0\r\n",
    ),
    *(
        gzip.compress("<p>Zoé".encode(), mtime=0),
        gzip.compress(b"cut off", mtime=0)[:-9],
        gzip.compress(b"", mtime=0),
    ),
]
_NEWS = [
    '"Lovell said grey," in May.',
    "“Lovel said gray,” in May.",
    "St. The a.m. The ... said [x]. O’Neill",
]
_NEWS_PAGE = f"<p>{'story ' * 70}<h3>Your (Views)...</h3><p>{'opinion ' * 90}"
_TEXT_RULES = [
    ("end_marker", "your (views)", None),
    *(
        ("title", "St.", None),
        ("abbreviation", "St.", None),
        ("abbreviation", "...", None),
        ("opener", "The", None),
    ),
    *(
        ("abbreviation", "a.", None),
        ("abbreviation", "a.m.", None),
        ("abbreviation", "[x].", None),
    ),
    *(
        ("spelling", "Lovell", "Lovel"),
        ("spelling", "O'Neill", "O'Neil"),
        ("spelling", "O'Neil", "ONeil"),
    ),
    *(
        ("spelling", "grey", None),
        ("spelling", "grey", "gray"),
        ("spelling", "grey", "gris"),
        ("spelling", "in", None),
    ),
]
_STATUS_LINES = [
    *[b"HTTP/1.1 200 OK"] * 9,
    b"HTTP/1.0 404",
    b"HTTP/1.1 301  Moved \xe9\r",
    b"HTTP/1.1 20 OK",
    b"",
]
_REQUEST_LINES = [
    b"GET /a%20b HTTP/1.1",
    b"POST / HTTP/1.0",
    b"PUT /\xe9\t HTTP/1.1",
    b"get / HTTP/1.1",
    b"GET /",
]


def write_table(
    folder: Path, name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    columns = _COLUMNS[name].split()
    schema = pa.schema(
        [(column, _COLUMN_TYPES.get(column, pa.string())) for column in columns]
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / (file_name or f"{name}.parquet"))


def write_empty_tables(folder: Path) -> str:
    for name in _COLUMNS:
        write_table(folder, name, [])
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    texts = [
        None,
        "",
        " \n\t",
        "x-" * 20_000,
        "Ada , " * 1500,
        *(_random_text(rng, _TEXT_PIECES) for _ in range(150)),
    ]
    pages = [
        None,
        "",
        "plain",
        "a<!-- open",
        "a<script>open",
        "a <p open <b <!-- x",
        "<<!-- -->p>",
        "<!-->x-->y",
    ]
    pages += [_random_text(rng, _HTML_PIECES) for _ in range(300)]
    entities = [
        (word, label) for word in WORDS for label in ("PERSON", "LOCATION", "DATE")
    ]
    hosts = [*HOSTS, *(f"site{i}.test" for i in range(14))]
    tables = {
        "archive_files": _random_archive_files(rng),
        "archive_records": _random_archive_records(rng),
        "html_pages": [
            (i, rng.choice(URLS), None, html) for i, html in enumerate(pages)
        ],
        "pages": [(i, rng.choice(URLS), html) for i, html in enumerate(pages[:40])],
        "page_texts": [
            (i, rng.choice(URLS), None, text) for i, text in enumerate(texts)
        ],
        "news_pages": [
            (i, None, None, html) for i, html in enumerate([_NEWS_PAGE, *pages[:40]])
        ],
        "news_texts": [
            (i, rng.choice(URLS), None, text)
            for i, text in enumerate(_NEWS + texts[:20])
        ],
        "text_rules": _TEXT_RULES * 2,
        "documents": [(i, text, rng.choice(HOSTS)) for i, text in enumerate(texts)],
        "labeled_tokens": _random_labeled_tokens(rng),
        "entity_mentions": _random_mentions(rng, hosts, entities),
        "count_lines": _random_count_lines(rng),
        "site_factors": [
            (host, _random_vector(rng))
            for host in [*hosts[:-4], "gone.test"]
            if host is not None
        ],
        "entity_factors": [
            (*entity, _random_vector(rng))
            for entity in [*entities[:-20], ("Alone", "TIME")]
        ],
        "tagger_weights": _random_weights(rng),
        "gazetteer": [
            (
                rng.choice([*WORDS, " Ada", "zoé", None]),
                rng.choice([*LABELS[2:5], None]),
                rng.choice([1, 2, None]),
            )
            for _ in range(80)
        ],
        "word_clusters": [
            (rng.choice(["ada", "zoé", "𐐨𐐨", "9", "9:99", "a9"]), rng.randrange(4))
            for _ in range(15)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


def _random_text(rng: random.Random, fragments: list[str]) -> str:
    return "".join(rng.choices(fragments, k=rng.randrange(1, 70)))


def _random_vector(rng: random.Random) -> list[float]:
    """Return a vector that is often all zeros or a duplicate, with values coarse enough to produce exact ties."""
    return rng.choice(
        [[0.0] * 10, [1.0] * 10, *[[rng.randrange(-2, 5) / 2 for _ in range(10)]] * 5]
    )


def _random_weights(rng: random.Random) -> list[tuple]:
    features = [
        "bias",
        "shape=Xx",
        "shape=x",
        "shape=d",
        "shape=d:d",
        "shape=Xx́",
        "shape=X'Xx",
        "shape=😀",
    ]
    features += [f"from={label}" for label in LABELS] + sorted(
        {f"end={word[-3:]}" for word in WORDS}
    )
    features += [
        f"{name}={word}" for name in ("word", "prev", "next") for word in WORDS
    ]
    return [
        (name, label, rng.randrange(-2, 3) * 500)
        for name in features
        for label in rng.sample(LABELS, 3)
    ]


def _random_http_message(rng: random.Random, start_lines: list[bytes]) -> bytes:
    lines = [rng.choice(start_lines), *rng.choices(_HEADER_LINES, k=rng.randrange(5))]
    lines += rng.choices([[_HEADER_LINES[0]], [], [b"no colon"]], [12, 7, 1])[0]
    return b"".join(
        line + rng.choice([b"\r\n", b"\n"]) for line in [*lines, b""]
    ) + rng.choice(_CONTENTS)


def _random_archive_records(rng: random.Random) -> list[tuple]:
    bodies = [
        ("response", None),
        ("response", b""),
        ("response", b"HTTP/1.1 200 OK\r\nA: b\r\n"),
        ("request", None),
    ]
    bodies += [
        (record_type, html_response("<p>Ada"))
        for record_type in (None, "Response", "metadata")
    ]
    bodies += [
        ("response", html_response(_random_text(rng, _HTML_PIECES))) for _ in range(60)
    ]
    bodies += [
        ("response", _random_http_message(rng, _STATUS_LINES)) for _ in range(1500)
    ]
    bodies += [
        ("request", _random_http_message(rng, _REQUEST_LINES)) for _ in range(300)
    ]
    rows = []
    for i, (record_type, body) in enumerate(bodies):
        header_names = rng.choices(
            ["WARC-Record-ID", "WARC-Concurrent-To", "warc-record-id"],
            k=rng.randrange(4),
        )
        headers = [
            (name, rng.choice([None, *[f"<urn:{rng.randrange(150)}>"] * 9]))
            for name in header_names
        ]
        rows.append(
            (
                i,
                "CC-0",
                i,
                rng.choice([SUNDAY_NIGHT, None]),
                record_type,
                rng.choice(URLS),
                headers,
                body,
            )
        )
    return rows + rng.sample(rows, 100)


def _random_archive_files(rng: random.Random) -> list[tuple]:
    def make_records(count: int) -> list[bytes]:
        pages = [html_response(_random_text(rng, _HTML_PIECES)) for _ in range(count)]
        record_types = rng.choices(
            ["response", "request", "Response", None], [9, 1, 1, 1], k=count
        )
        return [
            warc_record(record_type, rng.choice(URLS[:10]), page)
            for record_type, page in zip(record_types, pages)
        ]

    valid_archive = gzip_members(*make_records(4))
    single_member_archive = gzip_members(b"".join(make_records(12)))
    contents = {
        "CC-sound.warc.gz": valid_archive,
        "CC copy [1] 100%é.gz": valid_archive,
        "CC-large.warc.gz": gzip_members(*make_records(150)),
        "CC-plain.warc.gz": b"".join(make_records(3)),
        "CC-one-member.warc": single_member_archive,
        "CC-cut.warc.gz": single_member_archive[: len(single_member_archive) * 2 // 3],
        "CC-cut-trailer.warc.gz": valid_archive[:-3],
        "CC-corrupt.warc.gz": single_member_archive[:-200] + b"\xff" * 200,
        "CC-junk.warc.gz": valid_archive + b"\x00\x00",
        "CC-line-ends.warc": b"".join(make_records(2)) + b"\r\n",
        "CC-bad-length.warc.gz": gzip_members(
            *make_records(1),
            warc_record("response", "", b"ab", "Content-Length: 1\r\n"),
        ),
        "CC-huge-length.warc": make_records(1)[0]
        + warc_record(None, None, b"", f"Content-Length: {'9' * 30}\r\n"),
        "CC-bad-header.warc": make_records(1)[0]
        + warc_record(None, None, b"", "no colon\r\n")
        + make_records(1)[0],
        "CC-last-wins.warc": warc_record(
            "request", "é", b"", "WARC-Type\t:response \r\nWARC-Date:\r\n"
        ),
        "CC-nothing-inside.gz": gzip_members(b""),
        "CC-notes.txt": b"not an archive",
        "CC-empty.warc.gz": b"",
        "cc-lower.warc.gz": valid_archive,
        "CC-folder/CC-inner.warc.gz": valid_archive,
        "day=1/CC-inner.warc.gz": valid_archive,
        "_SUCCESS": b"",
    }
    return [
        (path, SUNDAY_NIGHT + timedelta(hours=rng.choice([0, 1, 900])), data)
        for path, data in contents.items()
    ]


def _random_labeled_tokens(rng: random.Random) -> list[tuple]:
    return [
        (
            doc_id,
            "train" if doc_id % 4 else "devtest",
            sent_no,
            tok_no,
            word,
            rng.choice([*LABELS, None]),
        )
        for doc_id in range(12)
        for sent_no in (0, 2, 3)
        for tok_no in rng.sample(range(20), rng.randrange(1, 14))
        for word in [rng.choice([*WORDS, "", "a b", "--x..", "Ab-12", "Longerword"])]
    ]


def _random_mentions(
    rng: random.Random, hosts: list, entities: list[tuple]
) -> list[tuple]:
    captures = [
        (
            rng.choice([*hosts, *hosts[:1] * 10]),
            rng.choices(entities + entities[:15] * 12, k=rng.randrange(1, 25)),
        )
        for _ in range(160)
    ]
    # Add a chain of sites that share entities only with their neighbours, plus one isolated site.
    chain = rng.sample(range(12), 12)
    captures += [
        (f"link{site}.test", [(f"L{i}", "PERSON"), (f"L{i + 1}", "PERSON")])
        for i, site in enumerate(chain)
    ]
    captures += [
        ("alone.test", [("a:b", "TIME"), ("a", "b:TIME")]),
        (None, [("Nowhere", "PERSON")]),
    ]
    rows = []
    for capture_id, (host, mentions) in enumerate(captures):
        loaded_at = SUNDAY_NIGHT + timedelta(
            hours=rng.choice([0, 1, 30, 200, 201, 400])
        )
        delay = timedelta(
            hours=rng.choice([0, 1, 48, 48, 100]),
            microseconds=rng.choice([-1, 0, 0, 1]),
        )
        fetched_at = rng.choice([*[loaded_at - delay] * 9, None])
        positions = rng.sample(
            [(sent_no, tok_no) for sent_no in range(2) for tok_no in range(14)],
            len(mentions),
        )
        rows += [
            (capture_id, host, fetched_at, loaded_at, *pos, *entity)
            for pos, entity in zip(positions, mentions)
        ]
    return rows + rng.choices(rows, k=150)


def _random_count_lines(rng: random.Random) -> list[tuple]:
    lines = [
        f"(({rng.choice(['a.example', 'b.example', 'null'])},({rng.choice(WORDS)},DATE)),{rng.randrange(4)})"
        for _ in range(400)
    ]
    lines += [
        None,
        "",
        "((a,(,DATE)),1)",
        "((,(x,DATE)),1)",
        "((a,(x,Date)),1)",
        "((a,(x,DATE)),-1)",
        "WARN",
    ] * 2
    lines += [
        "((a,(x,DATE)),1) ",
        "((a,(x,DATE)),1)\n",
        "((a,(x,DATE)),12345678901)",
        "((a,(x,DATE)),٣)",
    ] * 2
    lines += [
        "((a,(x,DATE)),1)((b,(y,TIME)),2)",
        "((a(,((x,\ny),TIME)),0000000007)",
    ] * 3
    folders = [
        *[f"count-per-site{epoch}" for epoch in (9, 10, 1700000000, "0010")] * 5,
        "count-per-site",
        "other1",
    ]
    return [
        (rng.choice([*folders, "count-per-site" + "1" * 19]), line) for line in lines
    ]
