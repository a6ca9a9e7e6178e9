"""Brute-force, single-machine reference implementations used to verify job results."""

import gzip
import ipaddress
import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np

from webentities.operators.pages.articles import END_MARKERS

SPACES = " \t\r\n\xa0"
DIGITS = "0123456789"
LABELS = ["DATE", "LOCATION", "MONEY", "O", "ORGANIZATION", "PERCENT", "PERSON", "TIME"]


def is_input_file(file_path):
    return file_path.startswith("CC") and "/" not in file_path


def decompress_gzip(content):
    """Return the bytes decompressed before any error, and whether the input is corrupt or truncated."""
    if not content.startswith(b"\x1f\x8b"):
        return content, False
    decompressed, decompressor = bytearray(), None
    for byte in content:
        decompressor = decompressor or zlib.decompressobj(31)
        try:
            decompressed += decompressor.decompress(bytes([byte]))
        except zlib.error:
            return bytes(decompressed), True
        decompressor = None if decompressor.eof else decompressor
    return bytes(decompressed), decompressor is not None


def archive_records(content):
    """Return a WARC file's (headers, body) records, and whether the file is corrupt."""
    remaining, is_corrupt = decompress_gzip(content)
    records = []
    while remaining:
        header_block, separator, after_headers = remaining.partition(b"\r\n\r\n")
        try:
            pairs = [
                line.split(":", 1) for line in header_block.decode().split("\r\n")[1:]
            ]
            headers = {name.strip(" \t"): value.strip(" \t") for name, value in pairs}
        except ValueError:
            break
        length = headers.get("Content-Length", "")
        if not (
            separator
            and header_block.startswith(b"WARC/")
            and re.fullmatch("[0-9]+", length)
        ):
            break
        if after_headers[int(length) : int(length) + 4] != b"\r\n\r\n":
            break
        records.append((headers, after_headers[: int(length)]))
        remaining = after_headers[int(length) + 4 :]
    return records, is_corrupt or bool(remaining)


def parse_message(body, start_line_pattern):
    """Parse an HTTP message into (start line groups, headers, remaining bytes), or return None if malformed."""
    lines, remaining = [], body or b""
    while True:
        line, separator, remaining = remaining.partition(b"\n")
        if not separator:
            return None
        if not line.removesuffix(b"\r"):
            break
        lines.append(line.removesuffix(b"\r").decode("latin-1"))
    start_match = (
        re.fullmatch(start_line_pattern, lines[0], re.DOTALL) if lines else None
    )
    headers = []
    for line in lines[1:]:
        if line[0] in " \t" and headers:
            headers[-1]["value"] += " " + line.strip(" \t")
        elif line[0] not in " \t" and ":" in line:
            name, value = line.split(":", 1)
            headers.append({"name": name.strip(" \t"), "value": value.strip(" \t")})
        else:
            return None
    return start_match and (start_match.groups(""), headers, remaining)


def parse_response(body):
    return parse_message(body, r"(HTTP/[0-9]\.[0-9]) ([0-9]{3})(?: (.*))?")


def parse_request(body):
    return parse_message(body, r"([A-Z]+) ([^ ]+) (HTTP/[0-9]\.[0-9])")


def header_values(headers, name):
    return [header["value"] for header in headers if header["name"].lower() == name]


def first_header(headers, name):
    return next(iter(header_values(headers, name)), None)


def framed_payload(headers, remaining):
    transfer_encoding = first_header(headers, "transfer-encoding")
    lengths = [
        int(v)
        for v in header_values(headers, "content-length")
        if re.fullmatch("[0-9]+", v)
    ]
    if transfer_encoding is None and lengths:
        return "length", (
            remaining[: lengths[-1]] if len(remaining) >= lengths[-1] else None
        )
    if (
        transfer_encoding is None
        or transfer_encoding.split(",")[-1].strip(" \t").lower() != "chunked"
    ):
        return "to_end", remaining
    payload = b""
    while True:
        line, separator, remaining = remaining.partition(b"\r\n")
        if not separator or not re.fullmatch(rb"[0-9a-fA-F]+", line.split(b";")[0]):
            return "chunked", None
        size = int(line.split(b";")[0], 16)
        if size == 0:
            return "chunked", payload
        if remaining[size : size + 2] != b"\r\n":
            return "chunked", None
        payload = payload + remaining[:size]
        remaining = remaining[size + 2 :]


def classify_record(record_type, uri, body):
    """Return (rejection reason, None) for a rejected record, otherwise (None, (status, headers, payload))."""
    if record_type is None or uri is None:
        return ("no_type" if record_type is None else "no_uri"), None
    if not (response := parse_response(body)):
        return "bad_head", None
    (_, status, _), headers, remaining = response
    if not (first_header(headers, "content-type") or "").startswith("text/html"):
        return "not_html", None
    payload = framed_payload(headers, remaining)[1]
    return (
        ("bad_payload", None)
        if payload is None
        else (None, (int(status), headers, payload))
    )


def page_html(record_type, uri, body):
    page = (
        classify_record(record_type, uri, body)[1]
        if record_type == "response"
        else None
    )
    if page is None:
        return None
    is_latin1 = "iso-8859-1" in first_header(page[1], "content-type").lower()
    return page[2].decode("latin-1" if is_latin1 else "utf-8", "replace")


def decode_with_declared_charset(headers, payload):
    if (first_header(headers, "content-encoding") or "").lower() == "gzip" and payload[
        :2
    ] == b"\x1f\x8b":
        try:
            payload = gzip.decompress(payload)
        except (OSError, EOFError, zlib.error):
            return None, None
    if payload.startswith(b"\xef\xbb\xbf"):
        return "utf-8", payload[3:].decode("utf-8", "replace")
    for text in (
        first_header(headers, "content-type"),
        payload[:1024].decode("latin-1"),
        "charset=utf-8",
    ):
        charset = re.match("[\"']?([a-z0-9-]*)", text.lower().partition("charset=")[2])[
            1
        ]
        if charset in ("utf-8", "iso-8859-1", "windows-1252"):
            return charset, payload.decode(charset, "replace")


def url_host(url):
    if url is None or re.search(
        r'[\s\x00-\x1f\x7f-\x9f"<>\\^`{|}]|%(?![0-9A-Fa-f]{2})|#.*#', url
    ):
        return None
    parts = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)", url)
    authority = parts and re.fullmatch(
        r"(?:[^@\[\]]*@)?(\[.*\]|[^:]*)(?::[0-9]*)?", parts[1]
    )
    if not authority or re.search(r"[\[\]]", parts[2]):
        return None
    host = authority[1]
    try:
        (
            ipaddress.IPv6Address(host[1:-1])
            if host.startswith("[")
            else ipaddress.IPv4Address(host)
        )
        return host
    except ValueError:
        labels = host.removesuffix(".").split(".")
        is_valid = all(
            re.fullmatch("[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?", label)
            for label in labels
        )
        return (
            host if is_valid and (len(labels) == 1 or labels[-1][0].isalpha()) else None
        )


def decode_escapes(text):
    entities = {
        "amp": "&",
        "lt": "<",
        "gt": ">",
        "quot": '"',
        "nbsp": "\xa0",
        "copy": "©",
        "middot": "·",
    }

    def decode_entity(match):
        if match[3]:
            return entities.get(match[3], match[0])
        code_point = int(match[1]) if match[1] else int(match[2], 16)
        return (
            chr(code_point)
            if 0 < code_point <= 0x10FFFF and not 0xD800 <= code_point <= 0xDFFF
            else match[0]
        )

    return re.sub("&(?:#([0-9]+)|#[xX]([0-9a-fA-F]+)|([a-z]+));", decode_entity, text)


def page_blocks(html):
    """Scan the HTML left to right and return its text blocks as (text, n_words, n_linked)."""
    tag_pattern = re.compile(f"<!--|<([/!]?)([A-Za-z][^{SPACES}/>]*)[^>]*>")
    blocks, in_link, pos = [[]], False, 0
    while pos < len(html):
        tag = tag_pattern.search(html, pos)
        text = html[pos : tag.start() if tag else None]
        blocks[-1] += [(character, in_link) for character in decode_escapes(text)]
        if not tag:
            break
        pos = tag.end()
        prefix = tag[1]
        name = (tag[2] or "").lower()
        if prefix is None or (prefix == "" and name in ("script", "style", "title")):
            closing_pattern = f"(?i)</{name}(?=[{SPACES}/>])[^>]*>" if name else "-->"
            closing_match = re.compile(closing_pattern).search(html, pos)
            pos = closing_match.end() if closing_match else len(html)
        elif name == "a" and prefix != "!":
            in_link = prefix == ""
        elif prefix == "!" or name not in (
            "b",
            "i",
            "u",
            "em",
            "strong",
            "span",
            "font",
        ):
            blocks.append([])
            in_link = False
    block_stats = []
    for block in blocks:
        words = [
            list(run)
            for is_space, run in groupby(block, lambda pair: pair[0] in SPACES)
            if not is_space
        ]
        text = " ".join("".join(character for character, _ in word) for word in words)
        block_stats.append((text, len(words), sum(word[0][1] for word in words)))
    return [block for block in block_stats if block[1]]


def classify_blocks(blocks):
    padded = [
        (0, 0),
        *((n_words, n_linked / n_words) for _, n_words, n_linked in blocks),
        (0, 0),
    ]
    content_flags = []
    for prev_block, (words, link_density), (next_words, _) in zip(
        padded, padded[1:], padded[2:]
    ):
        if link_density > 0.333333:
            content_flags.append(False)
        elif prev_block[1] <= 0.555556:
            content_flags.append(words > 16 or next_words > 15 or prev_block[0] > 4)
        else:
            content_flags.append(words > 40 or next_words > 17)
    return content_flags


def main_text(html):
    blocks = page_blocks(html)
    return "\n".join(
        block[0]
        for block, is_content in zip(blocks, classify_blocks(blocks))
        if is_content
    )


def extract_article(html, markers=()):
    """Scan a page's blocks in order and return its headline and article text."""
    blocks = page_blocks(html)
    title = page_title(html)
    content_flags = classify_blocks(blocks)
    runs = []
    n_content_words = 0
    for i, (text, n_words, _) in enumerate(blocks):
        is_marker = re.match(
            "|".join([*END_MARKERS, *map(re.escape, markers)]), text, re.IGNORECASE
        )
        if n_content_words >= 60 and n_words < 15 and is_marker:
            break
        if content_flags[i]:
            n_content_words += n_words
            if not runs or i - runs[-1][-1] > 2:
                runs.append([])
            runs[-1].append(i)
    if not runs:
        return None, ""
    run = max(runs, key=lambda indices: sum(blocks[i][1] for i in indices))

    def normalise(text):
        return "".join(
            character
            for character in text.lower()
            if unicodedata.category(character)[0] in "LN"
        )

    parts = [part.strip(" ") for part in re.split(" [|»«·–—-] |: ", title)]
    titles = {
        normalise(title),
        normalise(max(parts, key=lambda part: (len(part), part))),
    } - {""}
    headline = max(
        (i for i in range(run[0] + 1) if normalise(blocks[i][0]) in titles),
        default=None,
    )
    selected = [
        i
        for i in range(run[0] if headline is None else headline, run[-1] + 1)
        if content_flags[i] or i == headline
    ]
    return None if headline is None else blocks[headline][0], "\n".join(
        blocks[i][0] for i in selected
    )


def page_title(html):
    without_comments = re.sub(r"(?s)<!--.*?(?:-->|\Z)", "<>", html)
    title = re.search(f"(?i)<title(?=[{SPACES}/>])[^>]*>([^<]*)", without_comments)
    return (
        " ".join(re.findall(f"[^{SPACES}]+", decode_escapes(title[1]))) if title else ""
    )


def sentences(text):
    """Scan the text character by character and return its sentences as lists of tokens."""

    def is_word_char(character):
        return character in DIGITS or unicodedata.category(character)[0] in "LM"

    result, text, pos = [[]], (text or "") + "\n\n", 0
    while pos < len(text):
        end = pos + 1
        if text[pos] in DIGITS or unicodedata.category(text[pos])[0] == "L":
            is_token_char, joiners = (
                (DIGITS.__contains__, ".,:/-")
                if text[pos] in DIGITS
                else (is_word_char, "'-")
            )
            while is_token_char(text[end]) or (
                text[end] in joiners and is_token_char(text[end + 1])
            ):
                end += 1
        token = text[pos:end]
        if token not in SPACES:
            result[-1].append(token)
        if token == "\n" or (token in (".", "!", "?") and text[end] in SPACES):
            result.append([])
        pos = end
    return [sentence for sentence in result if sentence]


def shape(word):
    def classify_char(character):
        category = unicodedata.category(character)
        if category[0] == "L":
            return "X" if category == "Lu" else "x"
        return "d" if character in DIGITS else character

    return "".join(key for key, _ in groupby(map(classify_char, word)))


class ChainModel:
    """Reference implementation of the basic linear-chain sequence model, scored one feature at a time."""

    def __init__(self, weight_rows):
        self.weights = defaultdict(dict)
        for row in weight_rows:
            self.weights[row["feature"]][row["label"]] = row["weight"]
        self.moves = {
            (a, b): self.weights[f"from={a}"].get(b, 0) for a in LABELS for b in LABELS
        }

    def own_scores(self, tokens):
        scores = []
        for i, token in enumerate(tokens):
            features = [
                "bias",
                f"word={token}",
                f"end={token[-3:]}",
                f"shape={shape(token)}",
            ]
            features += [f"prev={word}" for word in tokens[max(0, i - 1) : i]]
            features += [f"next={word}" for word in tokens[i + 1 : i + 2]]
            feature_weights = [
                self.weights[feature] for feature in features if feature in self.weights
            ]
            scores.append(
                {
                    label: sum(row.get(label, 0) for row in feature_weights)
                    for label in LABELS
                }
            )
        return scores

    def total(self, scores, labels):
        transition_score = sum(self.moves[pair] for pair in zip(labels, labels[1:]))
        return transition_score + sum(
            emissions[label] for emissions, label in zip(scores, labels)
        )

    def best_labels(self, tokens):
        """Run Viterbi decoding, keeping the best path per final label and breaking ties alphabetically."""
        first_emissions, *remaining_emissions = self.own_scores(tokens)
        paths = {
            label: (-first_emissions[label], str(i)) for i, label in enumerate(LABELS)
        }
        for emissions in remaining_emissions:
            paths = {
                label: min(
                    (
                        cost - self.moves[prev_label, label] - emissions[label],
                        f"{path}{i}",
                    )
                    for prev_label, (cost, path) in paths.items()
                )
                for i, label in enumerate(LABELS)
            }
        return [LABELS[int(i)] for i in min(paths.values())[1]]

    def marginals(self, tokens):
        emissions = (
            np.array(
                [
                    [scores[label] for label in LABELS]
                    for scores in self.own_scores(tokens)
                ]
            )
            / 1000
        )
        transitions = (
            np.array([[self.moves[a, b] for b in LABELS] for a in LABELS]) / 1000
        )
        forward = [emissions[0]]
        backward = [np.zeros(len(LABELS))]
        for forward_emissions, backward_emissions in zip(
            emissions[1:], emissions[:0:-1]
        ):
            forward.append(
                np.logaddexp.reduce(forward[-1][:, None] + transitions, axis=0)
                + forward_emissions
            )
            backward.append(
                np.logaddexp.reduce(
                    transitions + backward_emissions + backward[-1], axis=1
                )
            )
        return np.exp(
            np.array(forward) + backward[::-1] - np.logaddexp.reduce(forward[-1])
        )

    def label_text(self, text):
        return [
            (sent_no, tok_no, token, label)
            for sent_no, tokens in enumerate(sentences(text))
            for tok_no, (token, label) in enumerate(
                zip(tokens, self.best_labels(tokens))
            )
        ]


def crawl_tokens(files, weight_rows):
    """Return every token in a crawl as (file_path, record_no, sent_no, tok_no, host, token, label)."""
    model, token_rows = ChainModel(weight_rows), []
    for file in files:
        records = (
            archive_records(file["content"])[0]
            if is_input_file(file["file_path"])
            else []
        )
        for record_no, (headers, body) in enumerate(records):
            uri = headers.get("WARC-Target-URI")
            text = main_text(page_html(headers.get("WARC-Type"), uri, body) or "")
            for sent_no, tok_no, token, label in model.label_text(text):
                token_rows.append(
                    (
                        file["file_path"],
                        record_no,
                        sent_no,
                        tok_no,
                        url_host(uri),
                        token,
                        label,
                    )
                )
    return token_rows


def crawl_counts(files, weight_rows):
    counts = Counter(
        row[4:] for row in crawl_tokens(files, weight_rows) if row[6] != "O"
    )
    return [(*key, n) for key, n in counts.items()]


def string_hash(text):
    state = 0
    for code_unit in np.frombuffer(text.encode("utf-16-le"), "<u2").tolist():
        state = (31 * state + code_unit) % 2**32
    return state - 2**32 * (state >> 31)


def pair_hash(first, second):
    def rotate_left(value, bits):
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    state = 0xCAFEBABE
    for text in (first, second):
        block = rotate_left(string_hash(text) * 0xCC9E2D51, 15) * 0x1B873593 % 2**32
        state = (rotate_left(state ^ block, 13) * 5 + 0xE6546B64) % 2**32
    state ^= 2
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> bits) * factor % 2**32
    return state - 2**32 * (state >> 31)


def ratings(mention_rows):
    """Count mentions by (host, (token, label)), excluding null hosts."""
    return Counter(
        (r["host"], (r["token"], r["label"]))
        for r in mention_rows
        if r["host"] is not None
    )


def solve_factors(observed, side, fixed_factors, regularisation=1.0):
    """Solve for the site (side 0) or entity (side 1) factors, holding the other side's factors fixed."""
    groups = defaultdict(list)
    for pair, n in observed.items():
        groups[pair[side]].append((fixed_factors[pair[1 - side]], n))
    factors = {}
    for key, rows in groups.items():
        vectors, targets = (np.array(column, float) for column in zip(*rows))
        penalty = regularisation * len(rows) * np.eye(vectors.shape[1])
        factors[key] = np.linalg.solve(
            vectors.T @ vectors + penalty, vectors.T @ targets
        )
    return factors


def run_als(observed, entities, iterations, regularisation=1.0):
    for _ in range(iterations):
        sites = solve_factors(observed, 0, entities, regularisation)
        entities = solve_factors(observed, 1, sites, regularisation)
    return sites, entities


def fit(observed, rank=10, regularisation=1.0):
    rng = np.random.default_rng(7)
    initial_factors = {
        entity: rng.normal(size=rank) / rank**0.5 for _, entity in observed
    }
    return run_als(observed, initial_factors, 20, regularisation)


def mean_squared_error(observed, sites, entities):
    return float(
        np.mean(
            [
                (n - sites[host] @ entities[entity]) ** 2
                for (host, entity), n in observed.items()
            ]
        )
    )


def loss(observed, sites, entities):
    l2_penalty = np.mean(
        [sites[host] @ sites[host] + entities[e] @ entities[e] for host, e in observed]
    )
    return mean_squared_error(observed, sites, entities) + l2_penalty
