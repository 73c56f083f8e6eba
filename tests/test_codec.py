import json
import math


from pricecast.functions.codec import decode_json, encode_json

FIELDS = [("a", "double"), ("b", "double"), ("n", "bigint")]

# Message texts made up for the test, covering malformed and oddly typed values.
CASES = [
    ('{"a": 1, "b": 2.5, "n": 7}', True, (1.0, 2.5, 7)),
    ('{"a": "3", "b": 1}', True, (None, 1.0, None)),
    ('{"a": NaN, "b": 1}', True, ("nan", 1.0, None)),
    ('{"a": "NaN", "b": 1}', True, (None, 1.0, None)),
    ('{"a": NaN, "b": "x"}', True, ("nan", None, None)),
    ('{"A": 1}', True, (None, None, None)),
    ('{"a": 1e3, "n": 1.5}', True, (1000.0, None, None)),
    ('{"a": true, "b": {"x": 1}, "n": "4"}', True, (None, None, None)),
    ('{"a": null}', True, (None, None, None)),
    ("{}", True, (None, None, None)),
    ("[1]", False, (None, None, None)),
    ('[{"a": 1}]', False, (None, None, None)),
    ("null", False, (None, None, None)),
    ('"text"', False, (None, None, None)),
    ('{"a": 1', False, (None, None, None)),
    ('{"a": 1} trailing', False, (None, None, None)),
    ('{"a": 1}{"a": 2}', False, (None, None, None)),
    ('{"a": 1}]', False, (None, None, None)),
    ('{"a": 1}, 5]', False, (None, None, None)),
    ('{"a": 1}, 5], {"b": 2}', False, (None, None, None)),
    ('{"a": 1}, "w": 0}', False, (None, None, None)),
    ('{"a": 1, "c": [{"w": 2}, 3]}', True, (1.0, None, None)),
    ("{'a': 1}", False, (None, None, None)),
    ('{"a": 1}, {"a": 2}', False, (None, None, None)),
    (' {"a": 1} ', True, (1.0, None, None)),
    ("oops", False, (None, None, None)),
    ("", False, (None, None, None)),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def test_decode_rules(spark):
    df = spark.createDataFrame([(i, t.encode()) for i, (t, _, _) in enumerate(CASES)], "i int, value binary")
    out = {r.i: r for r in decode_json(df, FIELDS, keep=["i"]).collect()}
    for i, (text, is_obj, values) in enumerate(CASES):
        row = out[i]
        assert bool(row.is_object) == is_obj, text
        assert tuple(_norm(row[f]) for f, _ in FIELDS) == values, text


def test_encode_round_trip_keeps_exact_doubles_and_nan(spark):
    rows = [(1.0, 2.5e-12, None), (float("nan"), 123456789.123456789, 3.0), (None, None, None), (1e300, -0.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    encoded = df.select(encode_json(["a", "b", "c"], ["a", "b", "c"]).alias("value"), "a", "b", "c")
    back = decode_json(encoded, [("a", "double"), ("b", "double"), ("c", "double")], keep=[])
    for src, got in zip(df.collect(), back.collect()):
        assert [_norm(x) for x in src] == [_norm(got[k]) for k in ("a", "b", "c")]
    texts = [r.value for r in encoded.collect()]
    assert texts[2] == "{}"
    assert '"a":NaN' in texts[1]
    assert json.loads(texts[0]) == {"a": 1.0, "b": 2.5e-12}
