"""Count-file and cleaned-line queries, their DuckDB statements and ranking operators."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from tagstats.operators import ranking
from tagstats.operators.counting import sum_by_key
from tagstats.plans import jobs, typed
from tests import bruteforce as bf
from tests.conftest import read_rows


def _duck(tables):
    con = duckdb.connect()
    for t in ("tag_counts", "tweets"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["tables_small", "tables_mid", "tables_odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_latest_versions_sql(spark, tables):
    got = {r.post_id: r.asDict(recursive=True) for r in typed.latest_post_versions(spark, tables).collect()}
    rows = _duck(tables).execute(typed.LATEST_POST_VERSIONS_SQL).fetchall()
    naive = [[v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r] for r in rows]
    assert got == {r[0]: dict(zip(typed.POST_COLUMNS, r)) for r in naive}


def test_typed_queries_read_only_their_columns(spark, tables):
    plan = typed.account_hashtag_counts(spark, tables)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema") :]
    assert "retweet" not in read and "screen_name" not in read and "lang" not in read and "user_mentions" not in read


def test_typed_trending_and_accounts(spark, tables):
    latest = {}
    for r in read_rows(tables, "tweets"):
        if r["post_id"] not in latest or r["ingested_at"] > latest[r["post_id"]]["ingested_at"]:
            latest[r["post_id"]] = r
    counter, accounts, behind = Counter(), defaultdict(list), defaultdict(list)
    for r in latest.values():
        tags = (r["entities"] or {}).get("hashtags") or []
        first = tags[0]["text"].lower() if tags and tags[0]["text"] is not None else None
        if first is not None:
            accounts[(r["user_id"], first)].append(r["created_at"].replace(tzinfo=None))
        if tags and r["text"] and (r["lang"] or "").lower() == "es" and first is not None:
            counter[first] += 1
            behind[first].append((r["retweet_count"], r["post_id"], r["user_id"], r["text"]))
    assert [(r.hashtag, r.cnt) for r in typed.trending_typed_posts(spark, tables).collect()] == bf.top(counter, 10)
    got = {(r.user_id, r.hashtag): (r.posts, r.first_at, r.last_at) for r in typed.account_hashtag_counts(spark, tables).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in accounts.items()}
    top = {(tag, i + 1, j + 1, *post) for i, (tag, _) in enumerate(bf.top(counter, 10))
           for j, post in enumerate(sorted(behind[tag], key=lambda p: p[:2], reverse=True)[:3])}
    shown = typed.trending_top_posts(spark, tables).select("hashtag", "hashtag_rank", "post_rank", "retweet_count", "post_id", "user_id", "text")
    assert set(map(tuple, shown.collect())) == top


def test_count_job_fails_on_bad_line(spark):
    # Made-up cleaned lines: one good, one truncated.
    lines = spark.createDataFrame([('{"hashtags":[["a"]],"text":["t"],"lang":["es"]}\t2',), ('{"hashtags":[["b"]',)], "value string")
    with pytest.raises(Exception, match="bad_json"):
        jobs.count_cleaned(lines, weighted=True, on_error="fail").collect()
    assert [tuple(r) for r in jobs.count_cleaned(lines, weighted=True, on_error="drop").collect()] == [("a", 2)]


# Made-up counts: a tie of three at the fourth place, one key with two counts, an accented pair.
RANKED = [("nube", 9), ("duna", 7), ("alba", 4), ("lago", 3), ("café", 3), ("cafÉ", 3), ("duna", 2), ("río", 1)]


@pytest.fixture(scope="module")
def ranked_counts(spark):
    return spark.createDataFrame(sorted(RANKED), "hashtag string, cnt long").repartition(3)


@pytest.mark.parametrize("n", [0, 2, 4, 5, 8, 20_000])
def test_top_n_orders(ranked_counts, n):
    assert [tuple(r) for r in ranking.top_n(ranked_counts, n).collect()] == RANKED[:n]


def test_top_n_refuses_negative(ranked_counts):
    with pytest.raises(ValueError):
        ranking.top_n(ranked_counts, -1)


def test_sort_and_full_ranking(ranked_counts):
    assert [r.hashtag for r in ranking.sort_by_key(ranked_counts).collect()] == ["alba", "cafÉ", "café", "duna", "duna", "lago", "nube", "río"]
    ranked = ranking.full_ranking(ranked_counts).orderBy("position").collect()
    assert [(r.hashtag, r.cnt, r.position) for r in ranked] == [(*row, i) for i, row in enumerate(RANKED, 1)]


def test_pairs_and_sums(spark):
    pairs = spark.createDataFrame([("a", 2), ("a", 2), ("a", 1)], "hashtag string, cnt long")
    assert sorted(tuple(r) for r in ranking.distinct_count_pairs(pairs).collect()) == [("a", 1), ("a", 2)]
    assert [tuple(r) for r in sum_by_key(pairs).collect()] == [("a", 5)]
    wide = spark.createDataFrame([("a", 2147483647), ("a", 1)], "hashtag string, cnt long")
    assert [tuple(r) for r in sum_by_key(wide).collect()] == [("a", 2147483648)]
