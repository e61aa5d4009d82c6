"""Per-file upserts, the learned jobs, and the shape of the main plans."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tagstats.operators import suggest
from tagstats.plans import capture, learning, typed, upserts
from tagstats.sources.committed import CommittedTable


def test_upsert_cleaned_posts(spark, tables_small, workdir):
    root = os.path.join(workdir, "cleaned")
    got = upserts.upsert_cleaned_posts_into(spark, tables_small, root).collect()
    expected = {(tuple(r.hashtags), r.text, r.lang): r.cnt for r in capture.clean_posts(spark, tables_small).collect()}
    assert {(tuple(r.hashtags), r.text, r.lang): r.cnt for r in got} == expected
    rows = capture.clean_post_rows(spark, tables_small).collect()
    first = {}
    for r in rows:
        key = (tuple(r.hashtags), r.text, r.lang)
        first[key] = min(first.get(key, r.file_name), r.file_name)
    assert {(tuple(r.hashtags), r.text, r.lang): r.first_file for r in got} == first
    again = upserts.upsert_cleaned_posts_into(spark, tables_small, root).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))
    held = CommittedTable(spark, os.path.join(root, "quarantine"), upserts.QUARANTINED).current().select("file_name", "line_no", "error")
    expected_bad = capture.quarantine_bad_lines(spark, tables_small).select("file_name", "line_no", "error")
    assert sorted(map(tuple, held.collect())) == sorted(map(tuple, expected_bad.collect()))


def test_language_prediction_quality(spark, tables_mid):
    predicted = learning.predict_post_language(spark, tables_mid)
    truth = typed.latest_post_versions(spark, tables_mid).select("post_id", F.lower("lang").alias("lang"))
    held = predicted.where("held_out").join(truth, "post_id")
    total = held.count()
    assert total > 0
    assert held.where(F.col("lang") == F.col("predicted_lang")).count() >= 0.6 * total
    assert predicted.where(~F.col("held_out")).count() > 0
    assert set(r.predicted_lang for r in predicted.collect()) <= set(learning.KNOWN_LANGUAGES)


def test_suggestions_cover_every_target(spark, tables_small):
    got = learning.suggest_hashtags(spark, tables_small).collect()
    assert len({r.post_id for r in got}) == len(got)
    assert all(r.suggested_hashtag is not None for r in got)
    assert any(r.held_out for r in got) and any(not r.held_out for r in got)


def test_suggestions_beat_the_most_frequent_hashtag(spark, tables_mid):
    held = [(row.suggested_hashtag, row.actual_hashtag) for row in learning.suggest_hashtags(spark, tables_mid).where("held_out").collect()]
    most = Counter(actual for _, actual in held).most_common(1)[0][1]
    assert sum(suggested == actual for suggested, actual in held) > most > 0


def test_common_words_count_in_suggestions(spark):
    # Made-up posts: "today" is in most of them, and goes with "sun" more often.
    tagged = spark.createDataFrame([("sun", "today beach")] * 3 + [("rain", "today umbrella"), ("wind", "kite")], "tag string, text string")
    votes = {r.word: (r.tag, r.vote) for r in suggest.train_votes(tagged).collect()}
    assert set(votes) == {"today", "beach", "umbrella", "kite"}
    assert votes["today"][0] == "sun" and 0 < votes["today"][1] < votes["beach"][1]
    posts = spark.createDataFrame([(1, "today"), (2, "unheard")], "post_id long, text string")
    most = spark.createDataFrame([("wind", 9)], "tag string, cnt long")
    got = {r.post_id: r.suggested_hashtag for r in suggest.suggest(spark.createDataFrame(
        [(w, *v) for w, v in votes.items()], "word string, tag string, vote double"), posts, most).collect()}
    assert got == {1: "sun", 2: "wind"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trending_plan_parses_once_and_stays_in_the_jvm(spark, tables_small):
    df = capture.trending_hashtags(spark, tables_small)
    df.collect()
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
    physical = _plan(df)
    assert "TakeOrderedAndProject" in physical
    assert "Python" not in physical and "ArrowEval" not in physical
    assert "partial_count" in physical


def test_scan_reads_only_needed_columns(spark, tables_small):
    physical = _plan(capture.trending_hashtags(spark, tables_small))
    assert "ReadSchema: struct<value:string>" in physical or "struct<value:string>" in physical
