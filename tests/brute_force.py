"""Brute-force Python reference implementations for logic that cannot be expressed in SQL."""

import csv
import io
import json
import math
import re
import statistics
import unicodedata
from collections import defaultdict

NULL_TOKENS = set(
    "NA N/A n/a #NA #N/A <NA> NULL null None NaN -NaN nan -nan 1.#IND -1.#IND 1.#QNAN -1.#QNAN".split()
)
NULL_TOKENS |= {"", "#N/A N/A"}


def fold(text):
    return (
        (text or "")
        .strip(" ")
        .upper()
        .translate(str.maketrans("ÁÉÍÓÚÄËÏÖÜÑ", "AEIOUAEIOUN"))
    )


def header(text):
    ascii_text = (
        unicodedata.normalize("NFKD", text.strip().lower())
        .encode("ascii", "ignore")
        .decode()
    )
    return re.sub("[^0-9A-Za-z_]+", "_", ascii_text)


def _parse_number(text):
    try:
        value = float(text)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def decimal_number(text):
    return (
        _parse_number(text) if set(text.strip(" ")) <= set("0123456789+-.eE") else None
    )


def measurement(text):
    return _parse_number("".join(char for char in text if char in "0123456789.-"))


def loose_number(text):
    cleaned = "".join(char for char in text if char in "0123456789,.-")
    thousands_sep = "." if cleaned.rfind(",") > cleaned.rfind(".") else ","
    value = _parse_number(cleaned.replace(thousands_sep, "").replace(",", "."))
    return value / 100 if value is not None and text.strip().endswith("%") else value


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def parse_csv(content, rename=header):
    """Parse CSV bytes and return the encoding, normalized header and records."""
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    header_row, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return encoding, [rename(name) for name in header_row], records


def kept_records(content):
    _, names, records = parse_csv(content)
    padded = [
        record + [""] * (len(names) - len(record))
        for record in records
        if len(record) <= len(names)
    ]
    return names, [
        [None if field in NULL_TOKENS else field for field in record]
        for record in padded
    ]


def stage_file_records(files, columns):
    for file in sorted(files, key=lambda file: file["file_id"]):
        names, records = kept_records(file["content"])
        for row_number, record in enumerate(records, 1):
            yield file["file_id"], row_number, *[
                record[names.index(c)] if c in names else None for c in columns
            ]


def infer_type(values):
    values = [value.strip(" ") for value in values]
    if values and all(
        re.fullmatch("[+-]?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values
    ):
        return "bigint"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if values and all(
        re.fullmatch(decimal_pattern, v) and math.isfinite(float(v)) for v in values
    ):
        return "double"
    return "string"


def parse_page_records(response):
    if (
        response["attempt"] > 4
        or response["http_status"] != 200
        or response["page_limit"] <= 0
    ):
        return None
    try:
        body = json.loads(response["body"] or "")
    except ValueError:
        return None
    records = body.get("data") if isinstance(body, dict) else body
    return (
        records
        if isinstance(records, list) and all(isinstance(r, dict) for r in records)
        else None
    )


def replay_pulls(responses):
    """Yield each pull's ID, failed offset (None on success) and accepted pages as (attempt, records) pairs."""
    for pull_id, pull_responses in sorted(
        group_by(responses, lambda response: response["pull_id"]).items()
    ):
        offset, pages = 0, []
        while valid_responses := [
            r
            for r in pull_responses
            if r["page_offset"] == offset and parse_page_records(r) is not None
        ]:
            response = min(valid_responses, key=lambda response: response["attempt"])
            pages.append((response["attempt"], parse_page_records(response)))
            offset = (
                offset + response["page_limit"]
                if len(parse_page_records(response)) >= response["page_limit"]
                else None
            )
        yield pull_id, offset, pages


def stage_pull_records(responses, columns):
    for pull_id, failed_offset, pages in replay_pulls(responses):
        records = (
            [record for _, page in pages for record in page]
            if failed_offset is None
            else []
        )
        for row_number, record in enumerate(records, 1):
            yield pull_id, row_number, *map(
                {header(key): value for key, value in record.items()}.get, columns
            )


def components(nodes, is_adjacent):
    """Map each node to its connected component, using pairwise adjacency checks."""
    unvisited, component_by_node = set(nodes), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {other for other in unvisited if is_adjacent(member, other)}
            unvisited -= neighbours
            members += neighbours
        component_by_node |= dict.fromkeys(members, frozenset(members))
    return component_by_node


def haversine_metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def close_pairs(texts, limit):
    texts = sorted(set(texts))
    for i, a in enumerate(texts):
        for b in texts[i + 1 :]:
            if abs(len(a) - len(b)) <= limit and (distance := edits(a, b)) <= limit:
                yield a, b, distance


def compute_clipped_stats(values):
    """Apply iterative 3-sigma clipping.

    Return the input count, inlier count, number of passes that removed outliers, and the inliers' min, max and mean.
    """
    remaining, passes = values, 0
    while True:
        mean = statistics.fmean(remaining)
        stddev = statistics.pstdev(remaining)
        bounds = mean - 3 * stddev, mean + 3 * stddev
        inliers = [
            x
            for x in remaining
            if bounds[0] <= x <= bounds[1]
            or any(math.isclose(x, b, rel_tol=1e-12) for b in bounds)
        ]
        if not stddev or len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                passes,
                min(remaining),
                max(remaining),
                mean,
            )
        remaining, passes = inliers, passes + 1
