"""Jobs with several outputs or steps read their source table once."""

import pytest

from tagstats.plans import capture, learning, typed, upserts
from tests.conftest import read_rows


def counted(table, rows_read):
    """The same rows, adding up how many were read."""

    def pass_on(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return table.mapInArrow(pass_on, table.schema)


@pytest.mark.parametrize(
    "module, query, table",
    [
        (capture, capture.clean_then_count_hashtags, "tweet_lines"),
        (upserts, upserts.upsert_cleaned_posts, "tweet_lines"),
        (typed, learning.predict_post_language, "tweets"),
        (typed, typed.trending_top_posts, "tweets"),
        (typed, typed.hashtag_keywords, "tweets"),
        (typed, typed.repost_cascades, "tweets"),
    ],
)
def test_source_is_read_once(spark, tables_small, monkeypatch, module, query, table):
    rows_read, read = spark.sparkContext.accumulator(0), module.read_table
    monkeypatch.setattr(module, "read_table", lambda *args: counted(read(*args), rows_read))
    assert query(spark, tables_small).count() > 0
    assert rows_read.value == len(read_rows(tables_small, table))
