"""Hand-built edge cases for decoding, enrichment and the upsert target, and properties of
decode/encode and latest-per-key."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickstate.operators.enrich import ARRIVAL_ORDER, STATE_COLUMNS, join_enrich, latest_state, project_state_row
from tickstate.operators.latest import desc_nulls_last
from tickstate.operators.messages import decode_messages, encode_messages
from tickstate.sinks import upsert

# A made-up dimension: a symbol with a NULL price, a symbol with two documents and a NULL symbol.
DIMENSION = [
    ("0101.HK", "Alpha", 20.5, 1000),
    ("0003.HK", "Gamma", None, 0),
    ("0002.HK", "Twin A", 70.0, 5),
    ("0002.HK", "Twin B", 71.0, 6),
    (None, "Nameless", 1.0, 1),
]

# Made-up messages: [case, key, value, expected state rows].
CASES = [
    ("match; time truncates", "a", "0101.HK,1605242152999", [("a|0101.HK", "0101.HK", "Alpha", 20.5, "2020-11-13 04:35:52")]),
    ("unknown symbol", "a", "9999.HK,1000", [("a|9999.HK", "9999.HK", None, None, "1970-01-01 00:00:01")]),
    ("case matters", "a", "0101.hk,1000", [("a|0101.hk", "0101.hk", None, None, "1970-01-01 00:00:01")]),
    ("null price", "a", "0003.HK,1000", [("a|0003.HK", "0003.HK", "Gamma", None, "1970-01-01 00:00:01")]),
    ("duplicate symbol", "a", "0002.HK,1000", [("a|0002.HK", "0002.HK", "Twin A", 70.0, "1970-01-01 00:00:01"),
                                                ("a|0002.HK", "0002.HK", "Twin B", 71.0, "1970-01-01 00:00:01")]),
    ("null key", None, "0101.HK,1000", [("|0101.HK", "0101.HK", "Alpha", 20.5, "1970-01-01 00:00:01")]),
    ("null value", "a", None, [("a|", None, None, None, None)]),
    ("empty value", "a", "", [("a|", "", None, None, None)]),
    ("both null", None, None, [("|", None, None, None, None)]),
    ("no comma", "a", "0101.HK", [("a|0101.HK", "0101.HK", "Alpha", 20.5, None)]),
    ("extra field", "a", "0101.HK,1000,x", [("a|0101.HK", "0101.HK", "Alpha", 20.5, "1970-01-01 00:00:01")]),
    ("non-numeric time", "a", "0101.HK,soon", [("a|0101.HK", "0101.HK", "Alpha", 20.5, None)]),
    ("padded time", "a", "0101.HK, 1000", [("a|0101.HK", "0101.HK", "Alpha", 20.5, None)]),
    ("decimal time", "a", "0101.HK,1999.7", [("a|0101.HK", "0101.HK", "Alpha", 20.5, "1970-01-01 00:00:01")]),
    ("negative time", "a", "0101.HK,-1500", [("a|0101.HK", "0101.HK", "Alpha", 20.5, "1969-12-31 23:59:59")]),
    ("time overflows long", "a", "0101.HK,99999999999999999999", [("a|0101.HK", "0101.HK", "Alpha", 20.5, None)]),
    ("time after year 9999", "a", "0101.HK,253402300800000", [("a|0101.HK", "0101.HK", "Alpha", 20.5, None)]),
    ("separator is not escaped", "a|b", "c,1000", [("a|b|c", "c", None, None, "1970-01-01 00:00:01")]),
]


@pytest.fixture(scope="module")
def dim(spark):
    return spark.createDataFrame(DIMENSION, "Symbol string, CompanyName string, LastPrice double, Volume long")


def messages(spark, rows):
    df = spark.createDataFrame(rows, "key string, value string, partition int, offset long")
    return df.selectExpr("cast(key as binary) key", "cast(value as binary) value", "partition", "offset")


@pytest.mark.parametrize("case,key,value,expected", CASES, ids=[c[0] for c in CASES])
def test_decode_enrich_project(spark, dim, case, key, value, expected):
    rows = project_state_row(join_enrich(decode_messages(messages(spark, [(key, value, 0, 1)])).drop("epoch_ms"), dim))
    assert sorted(tuple(r) for r in rows.select(*STATE_COLUMNS).collect()) == sorted(expected)


def test_invalid_utf8_becomes_replacement(spark):
    df = spark.createDataFrame([(bytes([0x61, 0xFF, 0x62]), bytes([0xE2, 0x82, 0x2C, 0x31]), 0, 1)],
                               "key binary, value binary, partition int, offset long")
    r = decode_messages(df).first()
    assert r["source_ip"] == "a�b" and r["stock_code"] == "�" and r["epoch_ms"] == 1


def run_batch(spark, dim, target, batch_id, rows):
    batch = messages(spark, rows)
    state_rows = project_state_row(join_enrich(decode_messages(batch).drop("epoch_ms"), dim))
    upsert.write_batch(state_rows, target, batch_id, ["rowkey"], desc_nulls_last(*ARRIVAL_ORDER))


def current(spark, target):
    state = upsert.read_state(spark, target, ["rowkey"], desc_nulls_last(*ARRIVAL_ORDER), STATE_COLUMNS)
    return {r["rowkey"]: (r["stock_name"], r["last_price"], r["timestamp"]) for r in state.collect()}


def test_upsert_sequence(spark, tmp_path):
    target = str(tmp_path / "state")
    schema = "Symbol string, CompanyName string, LastPrice double, Volume long"
    dim0 = spark.createDataFrame(DIMENSION, schema)
    run_batch(spark, dim0, target, 0, [("a", "0101.HK,10000", 0, 1), ("a", "0101.HK,20000", 0, 2), ("b", "0101.HK,15000", 0, 3)])
    assert current(spark, target) == {"a|0101.HK": ("Alpha", 20.5, "1970-01-01 00:00:20"),
                                      "b|0101.HK": ("Alpha", 20.5, "1970-01-01 00:00:15")}
    dim1 = spark.createDataFrame([("0101.HK", "Alpha", 21.0, 1000)] + DIMENSION[1:], schema)
    run_batch(spark, dim1, target, 1, [("a", "0101.HK,5000", 0, 4)])
    after_1 = {"a|0101.HK": ("Alpha", 21.0, "1970-01-01 00:00:05"), "b|0101.HK": ("Alpha", 20.5, "1970-01-01 00:00:15")}
    assert current(spark, target) == after_1
    run_batch(spark, dim1, target, 1, [("a", "0101.HK,5000", 0, 4)])
    assert current(spark, target) == after_1
    run_batch(spark, dim1, target, 2, [])
    assert current(spark, target) == after_1
    dim3 = spark.createDataFrame(DIMENSION[1:], schema)
    run_batch(spark, dim3, target, 3, [("b", "0101.HK,30000", 0, 5)])
    assert current(spark, target)["b|0101.HK"] == (None, None, "1970-01-01 00:00:30")
    assert current(spark, target)["a|0101.HK"] == after_1["a|0101.HK"]
    run_batch(spark, dim3, target, 4, [("c", "0002.HK,40000", 0, 6)])
    assert current(spark, target)["c|0002.HK"] == ("Twin B", 71.0, "1970-01-01 00:00:40")
    assert sorted(os.listdir(target)) == [f"batch_id={i}" for i in (0, 1, 3, 4)]


ips = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
symbols = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters=","), max_size=10)
millis = st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), ips), symbols, millis), min_size=1, max_size=30))
def test_decode_inverts_encode(spark, rows):
    table = spark.createDataFrame(rows, "source_ip string, stock_code string, epoch_ms long")
    back = decode_messages(encode_messages(table), carry=())
    got = sorted((tuple(r)[:3] for r in back.collect()), key=repr)
    assert got == sorted(rows, key=repr)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5), st.integers(0, 3),
                          st.one_of(st.none(), st.sampled_from(["x", "y"]))), min_size=1, max_size=40),
       st.integers(1, 7))
def test_latest_is_idempotent_and_partition_free(spark, rows, parts):
    data = [(k, "c", n, None, None, p, o) for k, o, p, n in rows]
    df = spark.createDataFrame(data, "rowkey string, stock_code string, stock_name string, last_price double, "
                                     "timestamp string, partition int, offset long")
    once = latest_state(df)
    assert sorted(map(tuple, latest_state(df.repartition(parts)).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    again = latest_state(once.withColumn("partition", once["stock_code"].isNull().cast("int")).withColumn("offset", once["stock_code"].isNull().cast("long")))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_salted_join_equals_plain_join(spark, odd):
    from tickstate.plans import feed

    decoded = feed.decoded(spark, odd).drop("epoch_ms")
    dim = feed.dimension(spark, odd)
    plain = join_enrich(decoded, dim)
    salted = join_enrich(decoded, dim, salt=7)
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def python_parse_long(text):
    """The integer rule in plain Python: optional sign, ASCII digits, optional dot and digits."""
    import re

    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text, flags=re.ASCII)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** 63) <= value < 2 ** 63 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="+-.0123456789 ex\n", max_size=24),
                          st.integers(-(2 ** 70), 2 ** 70).map(str)), min_size=1, max_size=40))
def test_parse_long_matches_the_rule(spark, texts):
    from tickstate.functions import parse_long

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_long("t")).collect()]
    assert got == [python_parse_long(t) for t in texts]


def python_state_time(epoch_ms):
    """UTC text of epoch milliseconds truncated toward zero to seconds; None outside years 1 to 9999."""
    from datetime import datetime, timedelta

    if epoch_ms is None:
        return None
    seconds = int(epoch_ms / 1000) if abs(epoch_ms) < 2 ** 52 else None
    if seconds is None or not (-62135596800 <= seconds <= 253402300799):
        return None
    return (datetime(1970, 1, 1) + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S").rjust(19, "0")


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-62135596800999, 253402300800999),
                          st.sampled_from([-1500, -1, 0, 999, 1000, 253402300799999, 253402300800000, -62135596800000,
                                           -62135596801000, 2 ** 63 - 1, -(2 ** 63)])), min_size=1, max_size=40))
def test_state_time_matches_python(spark, values):
    from tickstate.functions import format_epoch, millis_to_seconds

    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [r[0] for r in df.select(format_epoch(millis_to_seconds("ms"))).collect()]
    assert got == [python_state_time(v) for v in values]


def python_shortest_plain(x):
    """Shortest round-tripping decimal of ``x`` written without an exponent, always with a dot."""
    from decimal import Decimal

    text = format(Decimal(repr(x)), "f")
    return text if "." in text else text + ".0"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.floats(min_value=-1e15, max_value=1e15, allow_nan=False),
                          st.integers(0, 10 ** 7).map(lambda n: n / 1000),
                          st.floats(allow_nan=False, allow_infinity=False),
                          st.sampled_from([0.1, 3.0, 24.5, 1e-7, 123456.789, -0.0, 5e-324, -9.927526082972116e+17])),
                min_size=1, max_size=40))
def test_shortest_decimal_matches_python(spark, values):
    from tickstate.functions import shortest_decimal

    from tickstate.functions.numbers import shortest_scientific

    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    staged = df.select("x", shortest_scientific("x").alias("sci"))
    got = [r[0] for r in staged.select(shortest_decimal("x", "sci")).collect()]
    for v, text in zip(values, got):
        expected = python_shortest_plain(float(v))
        assert "." in text and "e" not in text.lower() and float(text) == float(v)
        assert len(text.lstrip("-0.").replace(".", "").rstrip("0")) == len(expected.lstrip("-0.").replace(".", "").rstrip("0"))
