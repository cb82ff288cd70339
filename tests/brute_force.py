"""Brute-force reference implementations for testing the library's parsers and algorithms."""

import json
import re
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np

DELIMITERS = {";": "semicolon", ",": "comma", "\t": "tab"}
TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")


def get_extension(filename):
    return filename.rsplit(".", 1)[1].lower() if "." in (filename or "") else ""


def decode(content):
    return content.decode("utf-8", "ignore")


def split_lines(text):
    lines = re.split(r"\r\n|\n|\r", text)
    return lines[:-1] if lines[-1] == "" else lines


def parse_delimited(text, delimiter):
    """Parse text character by character; return its records and whether a quote is unclosed."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    records, fields, field = [], [], ""
    in_quotes = False
    at_field_start = True
    position = 0
    while position < len(text):
        character = text[position]
        pair = text[position : position + 2]
        position += 1
        if in_quotes and pair == '""':
            field, position = field + '"', position + 1
        elif character == '"' and (in_quotes or at_field_start):
            in_quotes, at_field_start = not in_quotes, False
        elif not in_quotes and character == delimiter:
            fields = [*fields, field]
            field = ""
            at_field_start = True
        elif not in_quotes and (character == "\n" or pair == "\r\n"):
            if fields or not at_field_start:
                records.append([*fields, field])
            fields, field, at_field_start = [], "", True
        else:
            field, at_field_start = field + character, False
    if fields or not at_field_start:
        records.append([*fields, field])
    return records, in_quotes


def parse_with_inferred_delimiter(content):
    """Return the delimiter that yields the most header fields, and the records parsed with it."""
    parsed = {
        delimiter: parse_delimited(decode(content), delimiter)[0]
        for delimiter in DELIMITERS
    }
    best_delimiter = max(
        parsed, key=lambda delimiter: sum(map(len, parsed[delimiter][:1]))
    )
    return best_delimiter, parsed[best_delimiter]


def is_tabular(records):
    widths = list(map(len, records))
    return bool(widths) and widths[0] >= 2 and widths.count(widths[0]) * 2 > len(widths)


def parse_datetime(text, pattern):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def get_matching_types(text):
    integer_match = re.fullmatch(r"[+-]?[0-9]+", text)
    time_pattern = r"[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    type_checks = (
        integer_match and -(2**31) <= int(text) < 2**31,
        integer_match and -(2**63) <= int(text) < 2**63,
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII),
        text.lower() in ("true", "false"),
        parse_datetime(text, r"\d{4}-\d\d-\d\d"),
        parse_datetime(text, rf"\d{{4}}-\d\d-\d\d({time_pattern})?"),
    )
    return [name for name, matches in zip(TYPES, type_checks) if matches]


def infer_column_type(texts):
    matches = [get_matching_types(text) for text in set(texts) if text]
    return next(
        (name for name in TYPES if matches and all(name in m for m in matches)),
        "string",
    )


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_json(text):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        return None


def parse_json_object(text):
    parsed = parse_json(text)
    return parsed if isinstance(parsed, dict) else None


def json_document(text):
    parsed = parse_json(text)
    objects = parsed if isinstance(parsed, list) else [parsed]
    return objects if all(isinstance(item, dict) for item in objects) else None


def json_kind(value):
    names = {
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    return names.get(type(value), "number")


def infer_json_type(values):
    values = [value for value in values if value is not None]
    kinds = set(map(json_kind, values))
    if kinds == {"number"}:
        is_bigint = all(
            isinstance(value, int) and -(2**63) <= value < 2**63 for value in values
        )
        return "bigint" if is_bigint else "double"
    return kinds.pop().replace("object", "struct") if len(kinds) == 1 else "string"


def validate_file(text, file_format, delimiter):
    """Return a CSV or JSON Lines file's outcome and valid record, invalid record and column counts."""
    if file_format == "json":
        records = [parse_json_object(line) for line in text.split("\n") if line.strip()]
        valid = [record for record in records if record is not None]
        num_cols, is_complete = len(set().union(*valid)), bool(records)
    else:
        rows, in_quotes = parse_delimited(text, delimiter)
        num_cols, is_complete, records = (
            len(rows[0]) if rows else 0,
            rows and not in_quotes,
            rows[1:],
        )
        valid = [
            record
            for record in records[: len(records) - in_quotes]
            if len(record) <= num_cols
        ]
    outcome = "valid" if is_complete and len(valid) == len(records) else "invalid"
    return outcome, len(valid), len(records) - len(valid), num_cols


def find_frequent_itemsets(baskets, min_support):
    """Return the count of each frequent itemset by enumerating all subsets."""
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    return {
        itemset: n for itemset, n in counts.items() if n / len(baskets) >= min_support
    }


def squared_distances(points, other_points):
    return np.square(points[:, None, :] - np.asarray(other_points)[None, :, :]).sum(
        axis=2
    )


def silhouette_scores(points, labels):
    """Compute each point's silhouette score from pairwise squared distances."""
    clusters, assignments = np.unique(labels, return_inverse=True)
    sizes, scores = np.bincount(assignments), []
    for point, cluster in zip(points, assignments):
        distance_sums = np.bincount(assignments, np.square(points - point).sum(axis=1))
        intra_dist = distance_sums[cluster] / max(sizes[cluster] - 1, 1)
        inter_dist = min(
            distance_sums[c] / sizes[c] for c in range(len(clusters)) if c != cluster
        )
        is_zero = sizes[cluster] == 1 or intra_dist == inter_dist
        scores.append(
            0.0 if is_zero else (inter_dist - intra_dist) / max(intra_dist, inter_dist)
        )
    return np.array(scores)


def best_tree_error(points, labels, depth):
    """Return the sum of squared errors of a greedy regression tree that tries every threshold."""
    residuals, best_split = labels - labels.mean(), (0.0, None)
    for values in points.T if depth and len(labels) > 1 else ():
        order = values.argsort()
        counts = np.arange(1, len(labels))
        sums = residuals[order].cumsum()[:-1]
        gains = (
            sums**2 / (counts * (len(labels) - counts)) * (np.diff(values[order]) > 0)
        )
        if gains.max() > best_split[0]:
            best_split = gains.max(), values <= values[order][gains.argmax()]
    if best_split[1] is None:
        return float(np.square(residuals).sum())
    return sum(
        best_tree_error(points[s], labels[s], depth - 1)
        for s in (best_split[1], ~best_split[1])
    )
