"""Export-file parsing, checked against Spark's own CSV reader and hand-worked cases."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from basketry.functions.columns import normalize_items, normalize_payment, swap_quotes
from basketry.functions.literals import literal_as_json

WIDTH = 64


def _spark_csv_records(spark, text):
    """Records of ``text`` as Spark's CSV reader returns them (header line included)."""
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    schema = ", ".join(f"c{i} string" for i in range(WIDTH))
    df = spark.read.schema(schema).csv(folder, sep="~", quote='"', escape="\\", header=False, multiLine=True)
    return [list(r) for r in df.collect()]


def _padded(records):
    return [(r + [None] * WIDTH)[:WIDTH] for r in records]


TRICKY = (
    # made-up records exercising the dialect's corner cases
    'id~x~y\n'
    '1~"l1\nl2~z"~\n'
    '2~""~"a\\"b"\n'
    '3~"a""b"~k\n'
    '4~short\n'
    '5~a~b~extra\n'
    '6~"q\\\\w"~a\\nb\n'
    '7~ab"c~"x"y\n'
    '8~"a\\xb"~ z\n'
    '\n'
    '9~"abc\\""~" sp"\n'
)


def test_quote_rewrites(spark):
    cases = [
        ("{'a': 'b'}", '{"a": "b"}', '{"a": "b"}', '{"a": "b"}'),
        ("{'n': '5\" pad'}", '{"n": "5" pad"}', '{"n": "5 pad"}', '{"n": "5 pad"}'),
        ("{'c': \"L'Aquila\"}", '{"c": "L"Aquila"}', '{"c": L"Aquila}', '{"c": L"Aquila}'),
        ("{'n': 'Gift from rule: 7'}", '{"n": "Gift from rule: 7"}', '{"n": "Gift from rule 7"}', '{"n": "Gift from rule: 7"}'),
        ("{'fax': None}", '{"fax": None}', '{"fax": None}', '{"fax": None}'),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(swap_quotes("t"), normalize_items("t"), normalize_payment("t")).collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def _files(spark, rows):
    return spark.createDataFrame(rows, "filenm string, market string, content string")


def _specs(spark, required):
    return spark.createDataFrame(
        [("order_exports_it", required)], "dataset string, required_columns array<string>"
    )


PAYLOAD = "billing_address~extension_attributes~items~payment"


def test_literal_reader():
    assert literal_as_json("{'a': None, 'b': True, 'c': [1, 2.5, 'x\\'y']}") == '{"a": null, "b": true, "c": [1, 2.5, "x\'y"]}'
    assert literal_as_json("{'a': ") is None
    assert literal_as_json("not a literal") is None


def test_characters_written_as_two_escapes(spark):
    from basketry.functions.literals import parse_literal

    # made-up payloads: one character in two escapes, and the first half of one
    texts = [r"{'city': 'Praha \ud83d\ude00'}", r"{'city': '\ud83d'}", "{'city': 'Łódź'}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    cities = [r[0] for r in rows.select(F.try_variant_get(parse_literal(F.col("t")), "$.city", "string")).collect()]
    assert (cities[0], cities[2]) == ("Praha 😀", "Łódź")
