"""Streams give the batch answer, and a restart from the checkpoint neither loses nor repeats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from civiclink.sources.tables import SCHEMAS, read_table
from civiclink.streaming import bursts, lookups, posts, runner
from tests.compare import assert_same_rows


def test_stream_jobs_equal_batch_answers(spark, sf001):
    table = read_table(spark, sf001, "posts")
    assert_same_rows(posts.post_text_stream(spark, sf001), table.select("text").collect())

    keyword = table.where(F.lower("text").contains("donation") | F.lower("text").contains("contribution"))
    assert_same_rows(posts.post_keyword_stream(spark, sf001),
                     keyword.select("post_id", "received_at", "text").collect())

    got = posts.post_dedup_stream(spark, sf001)
    assert got.count() == got.select("post_id").distinct().count() == table.select("post_id").distinct().count()
    earliest = table.groupBy("post_id").agg(F.min("received_at").alias("received_at"))
    assert_same_rows(got.select("post_id", "received_at"), earliest.collect())

    distinct = table.dropDuplicates(["post_id"])
    counts = distinct.groupBy(F.date_trunc("hour", "created_at").alias("window_start"), "lang").count()
    assert_same_rows(posts.post_counts_windowed(spark, sf001), counts.collect())

    authors = distinct.groupBy("author").agg(F.count("*"), F.min("created_at"), F.max("created_at"))
    assert_same_rows(posts.post_author_activity_stream(spark, sf001), authors.collect())


def test_member_mentions_match_brute_force(spark, sf001):
    roster = read_table(spark, sf001, "house_members").collect()
    texts = {r["post_id"]: r["text"].lower() for r in read_table(spark, sf001, "posts").collect()
             if r["text"] is not None}
    want = []
    for m in roster:
        name = m["full_name"].strip(" ")
        if "," not in name:
            continue
        surname, rest = name.split(",", 1)
        rest = rest.strip(" ")
        given = rest.replace(",", " ").split(" ")[0]
        if not surname or not given:
            continue
        phrase = f"{given} {surname}".lower()
        n = sum(1 for t in texts.values() if phrase in t)
        if n:
            want.append((m["line_no"], phrase, n))
    assert_same_rows(posts.post_member_mentions_stream(spark, sf001), want)


def test_state_lookup_stream_equals_batch_lookup(spark, sf001):
    from civiclink.plans import lookup as lookup_jobs
    want = lookup_jobs.state_key_lookup(spark, sf001).select(
        "request_id", "state", F.when(F.col("known"), 200).otherwise(400).cast("int"), "members")
    assert_same_rows(lookups.state_lookup_stream(spark, sf001), want.collect())


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMAS["posts"]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


@pytest.mark.parametrize("job", ["dedup", "texts"])
def test_restart_adds_no_duplicates(spark, scratch, job):
    t = dt.datetime(2025, 1, 1)
    # Made-up posts; post 2 is redelivered in the second file.
    first = [(1, t, t, "@a", "en", "one"), (2, t, t + dt.timedelta(minutes=1), "@b", "en", "two")]
    second = [(2, t, t + dt.timedelta(hours=2), "@b", "en", "two"), (3, t, t + dt.timedelta(hours=3), "@a", "fr", None)]
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def run():
        stream = runner.file_stream(spark, landing + "/*", SCHEMAS["posts"], max_files_per_trigger=1)
        if job == "dedup":
            q = runner.start_upsert_log(posts.first_copy_updates(stream), out, ckpt, runner.AVAILABLE_NOW,
                                        transform=posts.new_first_copies)
        else:
            q = runner.start_append(posts.post_texts(stream), out, ckpt, runner.AVAILABLE_NOW)
        q.awaitTermination()

    _land(spark, first, landing, "part1")
    run()
    run()
    _land(spark, second, landing, "part2")
    run()
    result = spark.read.parquet(out)
    if job == "dedup":
        got = sorted((r["post_id"], r["received_at"]) for r in result.collect())
        assert got == [(1, t), (2, t + dt.timedelta(minutes=1)), (3, t + dt.timedelta(hours=3))]
    else:
        assert sorted((r["text"] or "") for r in result.collect()) == ["", "one", "two", "two"]


def test_upsert_log_keeps_the_latest_row_per_key(spark, scratch):
    log = os.path.join(scratch, "log")
    write = runner._write_batch(log)
    write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    write(spark.createDataFrame([("a", 3)], "k string, n long"), 1)  # a replayed batch replaces itself
    assert sorted(tuple(r) for r in runner.read_latest(spark, log, ["k"]).collect()) == [("a", 3), ("b", 1)]
    compacted = runner.compact_upsert_log(spark, log, ["k"], os.path.join(scratch, "compacted"))
    assert sorted(tuple(r) for r in compacted.collect()) == [("a", 3), ("b", 1)]


def test_part_files_and_changed_copies(spark, scratch):
    """Made-up posts in a folder of part files; later copies differ in time, language, author and text."""
    rows = [(1, "2025-01-01 00:10", 5, "ann", "en", "Kim Lee"), (1, "2025-01-01 03:10", 9, "bob", "fr", "nobody"),
            (2, "2025-01-01 00:20", 7, "ann", "en", "nobody"), (2, "2025-01-01 00:20", 8, "ann", "en", "so Kim Lee"), (3, "2025-01-01 05:00", 6, "ann", None, None)]
    table = spark.createDataFrame(rows, "post_id long, created string, at int, author string, lang string, text string").selectExpr(
        "post_id", "to_timestamp(created) as created_at", "timestamp_seconds(at) as received_at", "author", "lang", "text")
    table.repartition(5).write.parquet(f"{scratch}/posts.parquet")
    spark.createDataFrame([(0, "Lee, Kim", "CA", "1st")], "line_no long, full_name string, state string, district string").write.parquet(f"{scratch}/house_members.parquet")
    hours = {(r.window_start.hour, r.lang, r.posts) for r in posts.post_counts_windowed(spark, scratch).collect()}
    assert {(lang, n) for _, lang, n in hours} == {("en", 2), (None, 1)} and len(hours) == 2
    assert {(r.author, r.posts) for r in posts.post_author_activity_stream(spark, scratch).collect()} == {("ann", 3), ("bob", 1)}
    assert [r.posts for r in posts.post_member_mentions_stream(spark, scratch).collect()] == [2]
    assert posts.post_text_stream(spark, scratch).count() == 5


def brute_bursts(posts_by_member):
    out = set()
    for line_no, times in posts_by_member.items():
        burst = []
        for t in sorted(times):
            if burst and t - burst[-1] >= dt.timedelta(hours=24):
                out.add((line_no, burst[0], burst[-1], len(burst)))
                burst = []
            burst.append(t)
        out.add((line_no, burst[0], burst[-1], len(burst)))
    return out


def test_mention_bursts_after_late_posts_and_restarts(spark, scratch):
    """Made-up posts in five files; some are late, one joins two bursts, some are delivered again."""
    t = dt.datetime(2025, 1, 1)
    roster = spark.createDataFrame([(1, "Lee, Kim"), (2, "Oak, Ann")], "line_no long, full_name string")
    hours = [0, 30, 23, 100, 124, 99, 200, 15, 176, 7, 60, 400]
    rows = [(i, t + dt.timedelta(hours=h), t + dt.timedelta(days=50 + i), "@a", "en", "Kim Lee and ann oak" if i % 3 else "kim lee") for i, h in enumerate(hours)]
    rows += [(i, created + dt.timedelta(hours=300), received + dt.timedelta(days=40), author, lang, "kim lee, changed") for i, created, received, author, lang, _ in rows[:4]]
    rows += [(50, t, t + dt.timedelta(days=200), "@a", "en", None), (51, t, t + dt.timedelta(days=200), "@a", "en", "nobody")]
    for part in range(6):
        _land(spark, rows[3 * part:3 * part + 3], f"{scratch}/landing", f"part{part}")
        if part % 2:
            for _ in range(2):  # the second run finds nothing new
                stream = runner.file_stream(spark, f"{scratch}/landing/*", SCHEMAS["posts"], max_files_per_trigger=1)
                bursts.start_mention_bursts(stream, roster, f"{scratch}/log", f"{scratch}/checkpoint", runner.AVAILABLE_NOW).awaitTermination()
    times = {1: [r[1] for r in rows[:12]], 2: [r[1] for r in rows[:12] if r[0] % 3]}
    assert {tuple(r) for r in bursts.read_bursts(spark, f"{scratch}/log").select("line_no", "burst_start", "burst_end", "posts").collect()} == brute_bursts(times)


def test_mention_sessions_equal_a_batch_answer(spark, sf001):
    got = {tuple(r) for r in bursts.mention_sessions(spark, sf001).select("line_no", "burst_start", "burst_end", "posts").collect()}
    hits = posts.mentioned(read_table(spark, sf001, "posts"), read_table(spark, sf001, "house_members")).select("line_no", "created_at").collect()
    members = {}
    for r in hits:
        members.setdefault(r.line_no, []).append(r.created_at)
    assert got == brute_bursts(members)


def test_batch_preview_keeps_the_first_posts_of_each_batch(spark, scratch):
    """Made-up posts; a replayed batch replaces its rows."""
    t = dt.datetime(2025, 1, 1)
    frame = lambda ids: spark.createDataFrame([(i, t, t + dt.timedelta(minutes=i % 5), "@a", "en", f"p{i}") for i in ids], SCHEMAS["posts"])
    write = posts.preview_batches(f"{scratch}/out", rows=3)
    for ids, batch in ((range(7), 0), (range(4, 9), 0), ([9], 1), ([], 2)):
        write(frame(ids), batch)
    got = spark.read.parquet(f"{scratch}/out").orderBy("batch_id", "row").select("batch_id", "row", "post_id", "text").collect()
    assert [tuple(r) for r in got] == [(0, 0, 5, "p5"), (0, 1, 6, "p6"), (0, 2, 7, "p7"), (1, 0, 9, "p9")]


def test_sentiment_of_mentions(spark):
    """Made-up posts about one member: two kind ones, one angry, one neutral, one about nobody."""
    t = dt.datetime(2025, 1, 1)
    texts = ["Thanks Kim Lee, great!", "proud of kim lee", "Kim Lee: a disgrace", "Kim Lee spoke", "great day", None]
    table = spark.createDataFrame([(i, t, t, "@a", "en", x) for i, x in enumerate(texts)], SCHEMAS["posts"])
    roster = spark.createDataFrame([(1, "Lee, Kim")], "line_no long, full_name string")
    assert [tuple(r) for r in posts.member_sentiment(table, roster).collect()] == [(1, "kim lee", 4, 2, 1, 1, 0.5)]


def test_sentiment_learns_words_from_their_company(spark):
    """Made-up posts: 'zorple' comes with kind words, 'grumf' with angry ones, 'bill' with both."""
    t = dt.datetime(2025, 1, 1)
    texts = ["Zorple bill, thanks", "grumf bill: shame"] * 40 + ["kim lee zorple", "kim lee grumf", "Kim Lee bill", None, ""]
    table = spark.createDataFrame([(i, t, t, "@a", "en", x) for i, x in enumerate(texts)], SCHEMAS["posts"])
    roster = spark.createDataFrame([(1, "Lee, Kim")], "line_no long, full_name string")
    learned = posts.learned_polarities(table)
    got = {r.word: r.polarity for r in learned.collect()}
    assert set(got) == {"zorple", "grumf"} and got["zorple"] > 0.9 and got["grumf"] < -0.9
    row = posts.member_sentiment(table, roster, learned).first()
    assert (row.posts, row.positive, row.negative, row.neutral) == (3, 1, 1, 1)
    assert posts.learned_polarities(table.where("text like '%thanks'")).collect() == []
    assert posts.learned_polarities(table.limit(0)).collect() == []


def test_streams_without_any_mention(spark, scratch):
    t = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(1, t, t, "@a", "en", "nobody")], SCHEMAS["posts"]).write.parquet(f"{scratch}/posts.parquet")
    spark.createDataFrame([(1, "Lee, Kim", "Ohio", "1st")], SCHEMAS["house_members"]).write.parquet(f"{scratch}/house_members.parquet")
    assert posts.post_member_mentions_stream(spark, scratch).collect() == posts.post_sentiment(spark, scratch).collect() == []


def test_stored_counts_after_late_posts_and_restarts(spark, scratch):
    """Made-up posts in three files, each read by a run of its own: the log holds totals, not posts."""
    t = dt.datetime(2025, 1, 1)
    post = lambda i, hour, at, author: (i, t + dt.timedelta(hours=hour), t + dt.timedelta(days=at), author, "en", "x")
    files = [[post(1, 5, 1, "@a"), post(2, 5, 2, "@a"), post(3, 9, 3, "@b")], [post(1, 5, 4, "@a"), post(4, 2, 5, "@a")], [post(5, 5, 6, "@b"), post(4, 2, 7, "@a")]]
    for n, rows in enumerate(files):
        _land(spark, rows, f"{scratch}/landing", f"part{n}")
        for name, updates, added in (("hours", posts.first_copy_updates, posts.new_hourly_counts), ("authors", posts.author_posts, posts.new_author_activity)):
            stream = runner.file_stream(spark, f"{scratch}/landing/*", SCHEMAS["posts"], max_files_per_trigger=1)
            runner.start_upsert_log(updates(stream), f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", runner.AVAILABLE_NOW, transform=added).awaitTermination()
    hours = spark.read.parquet(f"{scratch}/hours").groupBy("window_start").sum("posts").collect()
    assert {(r[0], r[1]) for r in hours} == {(t + dt.timedelta(hours=h), n) for h, n in ((5, 3), (9, 1), (2, 1))}
    log = spark.read.parquet(f"{scratch}/authors")
    assert log.groupBy("author", "batch_id").count().where("count > 1").collect() == []
    authors = log.groupBy("author").agg(F.sum("posts"), F.min("first_post"), F.max("last_post")).collect()
    assert {tuple(r) for r in authors} == {("@a", 3, t + dt.timedelta(hours=2), t + dt.timedelta(hours=5)), ("@b", 2, t + dt.timedelta(hours=5), t + dt.timedelta(hours=9))}


def test_mentions_start_and_end_within_words(spark):
    """Made-up posts: a phrase may start and end inside words, and a surname may have several. No post is
    joined to phrases that merely share some letters with it."""
    names = ["Lee, Ann", "van der Berg, Al X.", "Leesburg, Joann", "Lee", "Lee, Bo", "O  Dell, Di"]
    roster = spark.createDataFrame(list(enumerate(names)), "line_no long, full_name string")
    texts = ["JoAnn Leesburg", "ann  lee", "national van der bergen", "al van der", "di o  dell!", None, "", "bo le"]
    tweets = spark.createDataFrame(list(enumerate(texts)), "post_id long, text string")
    hits = posts.mentioned(tweets, roster)
    assert sorted((r.line_no, r.post_id) for r in hits.collect()) == [(0, 0), (1, 2), (2, 0), (5, 4)]
    assert "gram" not in hits._jdf.queryExecution().optimizedPlan().toString()


def test_namesakes_do_not_multiply_posts(spark):
    """Made-up posts about a name that 40 members bear: the search finds each post once, and all 40 get it."""
    roster = spark.createDataFrame([(i, "Lee, Kim" if i % 2 else "Lee, Kim B.") for i in range(40)] + [(40, "Oak, Ann")], "line_no long, full_name string")
    tweets = spark.createDataFrame([(i, "so Kim Lee") for i in range(5)] + [(5, "ann oak, kim lee")], "post_id long, text string")
    assert posts.phrase_mentions(tweets, roster).count() == 7
    assert sorted((r.line_no, r.post_id) for r in posts.mentioned(tweets, roster).collect()) == sorted([(m, p) for m in range(40) for p in range(6)] + [(40, 5)])
    assert {(r.line_no, r.posts) for r in posts.member_sentiment(tweets, roster).collect()} == {(m, 6) for m in range(40)} | {(40, 1)}


def test_bursts_of_namesakes_are_worked_out_once(spark, monkeypatch):
    """Made-up posts about a name that 40 members bear: three posts are sorted into bursts, not 120."""
    t = dt.datetime(2025, 1, 1)
    sent = spark.createDataFrame([(i, t + dt.timedelta(hours=h), t, "@a", "en", "kim lee") for i, h in enumerate((0, 5, 60))], SCHEMAS["posts"])
    roster = spark.createDataFrame([(i, "Lee, Kim") for i in range(40)], "line_no long, full_name string")
    merge, rows = bursts.merge_bursts, []
    monkeypatch.setattr(bursts, "merge_bursts", lambda found, *of: rows.append(found.count()) or merge(found, *of))
    got = {tuple(r) for r in bursts.batch_bursts(roster)(posts.first_copy_updates(sent)).select("line_no", "burst_start", "posts").collect()}
    assert rows == [3] and got == {(m, t + dt.timedelta(hours=h), n) for m in range(40) for h, n in ((0, 2), (60, 1))}


def test_posts_of_one_file_are_searched_by_many_tasks(spark, scratch):
    """Made-up posts in one file: they are dealt out before the search, not after it."""
    t = dt.datetime(2025, 1, 1)
    spark.createDataFrame([(i, t, t, "@a", "en", "kim lee") for i in range(9)], SCHEMAS["posts"]).coalesce(1).write.parquet(f"{scratch}/posts")
    roster = spark.createDataFrame([(1, "Lee, Kim")], "line_no long, full_name string")
    plan = posts.member_mentions(spark.read.parquet(f"{scratch}/posts"), roster)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate") < plan.index("RepartitionByExpression") < plan.rindex("Relation")
