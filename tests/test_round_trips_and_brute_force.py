"""Jobs without an SQL statement, checked by round trips and brute force."""

import csv
import io
import math
import re

from pricecast.functions.codec import decode_json
from pricecast.plans import listings, requests
from pricecast.plans.catalog import LISTING_FEATURES


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_encoded_messages_parse_back_exactly(spark, sf001):
    decoded = {(r.partition, r.offset): r for r in requests.decode_listing_requests(spark, sf001).collect()}
    encoded = requests.encode_prediction_messages(spark, sf001)
    back = decode_json(encoded, [(f, "double") for f in LISTING_FEATURES], keep=["partition", "offset"]).collect()
    assert len(back) == len(decoded)
    for r in back:
        src = decoded[(r.partition, r.offset)]
        assert all(_same(src[f], r[f]) for f in LISTING_FEATURES)


def test_random_split_within_allowed_error(spark, sf001):
    r = listings.seeded_random_split(spark, sf001).first()
    usable = listings.split_counts(spark, sf001).first().n_usable
    assert r.n_rows == usable and r.n_train + r.n_test == r.n_rows
    assert abs(r.n_train - 0.8 * r.n_rows) <= 4 * math.sqrt(0.16 * r.n_rows)


def _brute_types(rows):
    files = {}
    for file_name, line_no, line in rows:
        files.setdefault(file_name, []).append((line_no, line))
    out = {}
    for name, lines in files.items():
        lines.sort()
        header = lines[0][1].rstrip("\r").lstrip("﻿").split(",")
        cols = [[] for _ in header]
        for _, line in lines[1:]:
            text = line.rstrip("\r")
            if text == "":
                continue
            cells = next(csv.reader(io.StringIO(text)))
            for i in range(len(header)):
                cell = cells[i] if i < len(cells) else ""
                cols[i].append(None if cell == "" else cell)
        for i, values in enumerate(cols):
            present = [v for v in values if v is not None]
            if not present:
                kind = "string"
            elif all(re.fullmatch(r"-?[0-9]+", v) and -(2**31) <= int(v) < 2**31 for v in present):
                kind = "int"
            elif all(re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in present):
                kind = "bigint"
            elif all(re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in present):
                kind = "double"
            else:
                kind = "string"
            out[(name, i + 1)] = (kind, len(values) - len(present))
    return out
