"""Documents with changing field types, and a dimension kept current from changes, against plain Python."""

import json
import re
from decimal import Decimal

import pytest

from tickstate.operators import mixed_documents as mixed
from tickstate.plans import feed

FIELDS = ["symbol", "CompanyName", "LastPrice", "Volume"]


def plain_read(text):
    """The four values, the fields present and the odd ones, read without Spark."""
    if text is None:
        return [None] * 4, [], []
    try:
        found = json.loads(text, parse_float=Decimal)
    except ValueError:
        found = None
    if not isinstance(found, dict):
        return [None] * 4, [], ["fields"]
    values, odd = [], []
    for f in FIELDS:
        raw = value = found.get(f)
        usual = isinstance(raw, str) if f in FIELDS[:2] else isinstance(raw, (int, Decimal)) and not isinstance(raw, bool)
        if f in FIELDS[2:]:
            if isinstance(raw, dict) and len(raw) == 1 and list(raw)[0] in ("$numberDecimal", "$numberLong"):
                value = list(raw.values())[0]
            if isinstance(value, str):
                value = Decimal(value.strip(" ")) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", value) else None
            elif not usual:
                value = None
            if value is not None and f == "Volume":
                value = int(value) if value == int(value) and -(2**63) <= value < 2**63 else None
            value = float(value) if value is not None and f == "LastPrice" else value
        elif not usual:
            value = None
        values.append(value)
        if raw is not None and (value is None or not usual):
            odd.append(f)
    return values, [f for f in FIELDS if f in found], sorted(odd)


# Made-up values of every kind that a collection without a schema can hold.
ODD = ['1', '1.50', '-0.0', '5e3', '1e-3', '"12.5"', '" +7 "', '"7."', '"1,000"', '"N/A"', '""', 'true', 'null', '[1]', '{}', '{"$numberDecimal":"1.5"}',
       '{"$numberLong":" 5 "}', '{"$numberLong":5}', '{"$numberLong":"5","x":1}', '9223372036854775807', '9223372036854775808', '"9223372036854775807.0"',
       '123456789012345678901234567890123456789012345', '3.0', '"0x1"', '"１"', '"1\\n"']
TEXTS = [None, "", "null", "[1]", "{}", '{"LastPrice":1} x', '{"LastPrice":1}]', '{"LastPrice":1}}', '{"LastPrice":1},"a":2', ' {"lastprice":1, "Volume":2}\n', "{'Volume':1}",
         *(f'{{"{f}":{v},"other":[{{}}]}}' for f in FIELDS for v in ODD)]


def test_odd_values_are_read_or_reported(spark):
    read = mixed.read_fields(spark.createDataFrame(list(enumerate(TEXTS)), "change_no long, fields string"))
    for r in read.collect():
        values, present, odd = plain_read(r["fields"])
        assert ([r[f] for f in FIELDS], r["present"], [o["field"] for o in r["odd"]]) == (values, present, odd), r["fields"]
    assert {r["raw"] for r in mixed.odd_values(read).filter("field = 'Volume'").collect()} >= {'"N/A"', "[1]", "true"}


def plain_apply(docs, changes):
    for _, key, op, text in sorted(changes, key=lambda c: c[0]):
        values, present, odd = plain_read(text)
        is_object = text is not None and odd != ["fields"]
        if op == "insert" and is_object:
            docs[key] = values
        elif op == "update" and is_object and key in docs:
            docs[key] = [v if f in present else old for f, v, old in zip(FIELDS, values, docs[key])]
        elif op == "delete":
            docs.pop(key, None)
    return docs


@pytest.mark.parametrize("scale", ["odd", "small"])
def test_dimension_after_all_changes(spark, scale, request, tmp_path):
    folder = request.getfixturevalue(scale)
    docs = spark.read.parquet(f"{folder}/stock_docs.parquet")
    changes = spark.read.parquet(f"{folder}/stock_doc_changes.parquet")
    rows = {tuple(r) for r in changes.select("change_no", "_id", "op", "fields").collect()}
    expected = plain_apply({r["_id"]: [r[f] for f in FIELDS] for r in docs.collect()}, rows)
    as_dict = lambda df: {r["_id"]: [r[f] for f in FIELDS] for r in df.collect()}
    assert as_dict(feed.dimension_apply_changes(spark, folder)) == expected
    loaded = feed.documents_mixed_types_load(spark, folder).collect()
    assert {r["change_no"]: ([r[f] for f in FIELDS], r["odd_fields"]) for r in loaded} == {n: plain_read(t)[::2] for n, _, _, t in rows}
    assert len(loaded) == len({r[0] for r in rows})
    # In batches, each applied twice.
    target, last = str(tmp_path / "dimension"), max(r[0] for r in rows)
    mixed.start_dimension(docs, target)
    for upto in (last // 3, last // 3, last, last):
        assert mixed.update_dimension(spark, target, changes.filter(f"change_no <= {upto}")) == upto
    assert as_dict(mixed.read_dimension(spark, target)) == expected
