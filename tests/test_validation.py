from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagstats.operators.decode import decode_lines, valid_posts, validate_lines
from tagstats.plans import capture
from tests import bruteforce as bf
from tests.conftest import read_rows

# Made-up post lines covering each validation outcome.
INVALID = [
    ('{"text":', "bad_json"),
    ('[{"text":"x"}]', "bad_json"),
    ('{"text":"x","TEXT":"y","lang":"es","entities":{"hashtags":[]}}', "bad_json"),
    ('{"delete":{"id":1}}', "bad_hashtags"),
    ('{"text":null,"lang":"es","entities":{"hashtags":[]}}', "bad_text"),
    ('{"text":5,"lang":"es","entities":{"hashtags":[{"text":"a"}]}}', "bad_text"),
    ('{"text":"x","lang":"en","entities":{"hashtags":["a"]}}', "bad_tag"),
    ('{"text":"x","lang":"es","entities":{"hashtags":[{"text":"a"},{}]}}', "bad_tag"),
    ('{"text":"x","entities":{"hashtags":[{"text":"a"}]}}', "missing_lang"),
    ("", "bad_json"),
    (" \t ", "bad_json"),
    ("﻿{\"text\":\"x\",\"lang\":\"es\",\"entities\":{\"hashtags\":[]}}", "bad_json"),
    ("{'text':'x'}", "bad_json"),
    ('{"text":"x","lang":"es","entities":{"hashtags":[]}} {"a":1}', "bad_json"),
    ('{"text":"x","lang":"es","entities":{"hashtags":[]}}]', "bad_json"),
    ('{"text":"x","lang":"es","entities":{"hashtags":[]}}}', "bad_json"),
    ('{"text":"x","lang":"es","entities":{"hashtags":[]}},{"a":1}', "bad_json"),
    ('{"text":"x","lang":"es","entities":{"hashtags":[],"hashtags":[]}}', "bad_json"),
    ('{"text":"x","lang":"es","entities":{"hashtags":{}}}', "bad_hashtags"),
    ('{"text":"x","lang":"es","entities":null}', "bad_hashtags"),
]
VALID = [
    '{"text":"x","lang":"es","entities":{"hashtags":[]}}\r',
    '  {"text":"x","lang":"es","entities":{"hashtags":[]}}  ',
    '{"text":"","entities":{"hashtags":["a"]}}',
    '{"text":"x","entities":{"hashtags":[]}}',
    '{"text":"x","lang":null,"entities":{"hashtags":[{"text":"A"}]}}',
]


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


def test_codes_on_made_up_lines(spark):
    values = [v for v, _ in INVALID] + VALID
    expected = [c for _, c in INVALID] + [None] * len(VALID)
    got = {r.line_no: r.error for r in validate_lines(_frame(spark, values)).collect()}
    assert [got[i] for i in range(len(values))] == expected
    assert [bf.decode(v)[0] for v in values] == expected


def test_fail_mode_raises_even_for_other_languages(spark):
    bad = ['{"text":"x","lang":"en","entities":{"hashtags":["a"]}}']
    df = valid_posts(_frame(spark, bad), on_error="fail").where(F.col("lang") == "es")
    with pytest.raises(Exception, match="bad_tag"):
        df.collect()


def test_fail_mode_passes_valid_lines(spark):
    rows = valid_posts(_frame(spark, VALID), on_error="fail").collect()
    assert len(rows) == len(VALID)


def test_decoded_fields_keep_escaped_capitals(spark):
    line = r'{"Text":"Hola","LANG":"ES","Entities":{"HashTags":[{"Text":"R\u00CDO"},{"text":"Sol"}]}}'
    row = decode_lines(_frame(spark, [line])).collect()[0]
    assert row.error is None
    assert row.text == "hola" and row.lang == "es"
    assert row.hashtags == ["rÍo", "sol"]


@pytest.mark.parametrize("which", ["tables_small", "tables_odd"])
def test_validation_matches_bruteforce(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = read_rows(tables, "tweet_lines")
    expected = {(r["file_name"], r["line_no"]): bf.decode(r["value"])[0] for r in rows}
    got = {(r.file_name, r.line_no): r.error for r in capture.validate_post_lines(spark, tables).collect()}
    assert got == expected
    summary = {r.error: r.lines for r in capture.validation_summary(spark, tables).collect()}
    assert summary == dict(Counter(e or "ok" for e in expected.values()))
