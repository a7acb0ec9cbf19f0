"""Streams of social posts: texts, keyword posts, first copies, hourly counts, author activity
and member mentions.

Posts arrive in ``received_at`` order and about one in fifty is redelivered later. Counting jobs
drop redelivered copies with Spark's streaming deduplication (copies are identical apart from
``received_at``); the deduplicated stream itself keeps the earliest-received copy of each post
with a streaming aggregation whose state remembers every post seen. No job sets a watermark by
default, because a post must count however late it arrives; ``lateness`` bounds the state where
a business rule allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclink.functions.text import text_mentions
from civiclink.session import stored, work_dir
from civiclink.sources.tables import read_table
from civiclink.streaming import runner

PREVIEW_ROWS = 10
# Members' phrases (some hundred bytes each) that are sent to every task; more are joined by shuffle.
BROADCAST_PHRASES = 1_000_000


def post_texts(posts: DataFrame) -> DataFrame:
    return posts.select("text")


def keyword_posts(posts: DataFrame) -> DataFrame:
    """Posts whose lower-cased text mentions a donation or contribution."""
    return posts.where(text_mentions("text")).select("post_id", "received_at", "text")


def first_copy_updates(posts: DataFrame) -> DataFrame:
    """Per post: its earliest-received copy so far, and the first and latest micro-batch
    (by batch timestamp) in which a copy arrived. Run in update mode, a post is new in a batch
    exactly when both batch times are that batch's; the aggregation state remembers every post
    already seen, so later copies never make it new again."""
    copy = F.struct("created_at", "received_at", "author", "lang", "text")
    stamped = posts.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy("post_id").agg(
        F.min_by(copy, "received_at").alias("first"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"))


def new_first_copies(updates: DataFrame) -> DataFrame:
    """The rows of one micro-batch of first_copy_updates that are new in that batch."""
    return updates.where(F.col("first_seen") == F.col("last_seen")).select(
        "post_id", *[F.col(f"first.{c}").alias(c) for c in ("created_at", "received_at", "author", "lang", "text")])


def new_hourly_counts(updates: DataFrame) -> DataFrame:
    """Posts per UTC hour of creation and language that one micro-batch of first_copy_updates adds."""
    return (new_first_copies(updates).groupBy(F.window("created_at", "1 hour").alias("w"), "lang")
            .agg(F.count("*").alias("posts"))
            .select(F.col("w.start").alias("window_start"), "lang", "posts"))


def author_posts(posts: DataFrame) -> DataFrame:
    """First and last creation time of each (author, post_id), over all copies, and the first and latest
    micro-batch in which one arrived."""
    return posts.withColumn("_batch_time", F.current_timestamp()).groupBy("author", "post_id").agg(
        F.min("created_at").alias("first_post"), F.max("created_at").alias("last_post"),
        F.min("_batch_time").alias("first_seen"), F.max("_batch_time").alias("last_seen"))


def new_author_activity(updates: DataFrame) -> DataFrame:
    """What one micro-batch of author_posts adds to each author: new posts, first and last creation time."""
    return updates.groupBy("author").agg(
        F.count_if(F.col("first_seen") == F.col("last_seen")).alias("posts"), F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post"))


def mention_phrases(roster: DataFrame) -> DataFrame:
    """(line_no, phrase, given, surname): 'given surname' lower-cased, and its parts before and after the first space.

    surname = trimmed name up to its first comma; given = the text after it, trimmed, up to the
    next space or comma.
    """
    name = F.trim("full_name")
    surname = F.substring_index(name, ",", 1)
    rest = F.trim(F.substring(name, F.instr(name, ",") + 1, F.length(name)))
    given = F.regexp_extract(rest, "^[^ ,]*", 0)
    phrase = F.lower(F.concat(given, F.lit(" "), surname))
    ok = (F.instr(name, ",") > 0) & (F.length(surname) > 0) & (F.length(given) > 0)
    phrases = roster.select("line_no", F.when(ok, phrase).alias("phrase")).where(F.col("phrase").isNotNull())
    first = F.substring_index("phrase", " ", 1)
    return phrases.select("line_no", "phrase", first.alias("given"), F.substring(F.col("phrase"), F.length(first) + 2, F.length("phrase")).alias("surname"))


def phrase_mentions(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """The posts beside each phrase of a member that their lower-cased text contains: phrase and the post's
    columns, once for every place where the phrase stands. Namesakes share a phrase, which is looked up once
    for all of them; of_members tells whose it is.

    A phrase stands where a word ends in the given name and the text after it starts with the surname. So
    word ends are looked up among the given names, and only where one fits, beginnings of the following
    text among the surnames. No text is compared with phrases that it does not contain, however many there are.

    Phrases are written first, because a streaming plan is never revised: at most BROADCAST_PHRASES are
    sent to every task, so that no text is shuffled.
    """
    phrases = stored(mention_phrases(roster).drop("line_no").distinct(), "phrases")
    length = F.length("surname")
    givens = phrases.groupBy("given").agg(F.min(length).alias("_shortest"), F.max(length).alias("_longest")).withColumnRenamed("given", "_given")
    if phrases.count() <= BROADCAST_PHRASES:
        phrases, givens = F.broadcast(phrases), F.broadcast(givens)
    words = posts.where(F.col("text").isNotNull()).select("*", F.split(F.lower("text"), " ").alias("_words"))
    # The last word has no text after it.
    ends = F.flatten(F.transform(F.slice("_words", F.lit(1), F.size("_words") - 1), lambda w, i: F.transform(
        F.when(w == "", F.array().cast("array<int>")).otherwise(F.sequence(F.lit(1), F.length(w))),
        lambda k: F.struct(F.substring(w, k, F.length(w)).alias("end"), i.alias("i")))))
    named = words.select("*", F.explode(ends).alias("_at")).select("*", F.col("_at.end").alias("_given")).join(givens, "_given")
    after = named.withColumn("_after", F.array_join(F.slice("_words", F.col("_at.i") + 2, F.size("_words")), " "))
    longest = F.least("_longest", F.length("_after"))
    starts = F.when(longest >= F.col("_shortest"), F.transform(
        F.sequence("_shortest", longest), lambda n: F.substring(F.col("_after"), F.lit(1), n)))
    found = after.select(*posts.columns, F.col("_given").alias("given"), F.explode(starts).alias("surname"))
    return found.join(phrases, ["given", "surname"]).select("phrase", *posts.columns)


def of_members(found: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows about phrases as rows about members: line_no and the columns of ``found``, for each member with the phrase.

    Posts are summed up by phrase before this step, or each would be repeated for all namesakes.
    """
    return found.join(mention_phrases(roster).select("line_no", "phrase"), "phrase").select("line_no", *found.columns)


def mentioned(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """Each post once beside every member whose phrase its lower-cased text contains: line_no and the
    post's columns."""
    return of_members(phrase_mentions(posts, roster).dropDuplicates(["phrase", "post_id"]), roster).drop("phrase")


def member_mentions(posts: DataFrame, roster: DataFrame) -> DataFrame:
    """(phrase, post_id, text): each post once beside every phrase of a member that its lower-cased text
    contains. As a stream it remembers only these pairs, not every post. Posts are dealt out first: searching
    them takes far longer than reading, and one file may hold very many."""
    return phrase_mentions(posts.select("post_id", "text").repartition("post_id"), roster).dropDuplicates(["phrase", "post_id"])


def new_mention_counts(roster: DataFrame):
    """Posts about each member that one micro-batch of member_mentions adds."""
    return lambda mentions: of_members(mentions.groupBy("phrase").agg(F.count("*").alias("posts")), roster)


def preview_batches(path: str, rows: int = PREVIEW_ROWS):
    """A foreachBatch function keeping the first ``rows`` posts of every micro-batch, by
    arrival, in ``path`` (partition batch_id, rewritten when a batch is replayed)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        order = Window.orderBy("received_at", "post_id")
        first = (batch.orderBy("received_at", "post_id").limit(rows)
                 .withColumn("row", (F.row_number().over(order) - 1).cast("long")))
        (first.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .select("batch_id", "row", "post_id", "received_at", "author", "text")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


# ---------------------------------------------------------------------------------------------
# jobs: the posts table replayed as a stream to completion


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner.table_stream(spark, base_dir, "posts")


def post_text_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner.run_append(spark, post_texts(_posts(spark, base_dir)), "post-text", runner.EVERY_FIVE_SECONDS)


def post_keyword_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return runner.run_append(spark, keyword_posts(_posts(spark, base_dir)), "post-keyword")


def post_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = runner.run_batches(spark, first_copy_updates(_posts(spark, base_dir)), "post-dedup",
                             new_first_copies, output_mode="update")
    return out.drop("batch_id")


def post_counts_windowed(spark: SparkSession, base_dir: str) -> DataFrame:
    added = runner.run_batches(spark, first_copy_updates(_posts(spark, base_dir)), "post-counts", new_hourly_counts, output_mode="update")
    return added.groupBy("window_start", "lang").agg(F.sum("posts").alias("posts"))


def post_author_activity_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    added = runner.run_batches(spark, author_posts(_posts(spark, base_dir)), "post-authors", new_author_activity, output_mode="update")
    return added.groupBy("author").agg(F.sum("posts").alias("posts"), F.min("first_post").alias("first_post"), F.max("last_post").alias("last_post"))


def post_member_mentions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    roster = read_table(spark, base_dir, "house_members")
    added = runner.run_batches(spark, member_mentions(_posts(spark, base_dir), roster), "post-mentions", new_mention_counts(roster),
                               schema="line_no long, phrase string, posts long")
    return added.groupBy("line_no", "phrase").agg(F.sum("posts").alias("posts"))


def post_batch_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = work_dir(spark, "post-preview")
    query = (_posts(spark, base_dir).writeStream
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(**runner.AVAILABLE_NOW)
             .foreachBatch(preview_batches(f"{folder}/out"))
             .start())
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/out").select("batch_id", "row", "post_id", "received_at",
                                                      "author", "text")


# ---------------------------------------------------------------------------------------------
# sentiment of posts that mention members

# Word polarities for scoring posts: positive words +1, negative words -1. English first, then
# the Spanish, French and German words the post stream uses for support and rejection.
POSITIVE_WORDS = (
    "thanks", "thank", "proud", "support", "supports", "historic", "finally", "relief", "great",
    "good", "win", "wins", "welcome", "grateful", "congratulations", "apoyo", "gracias",
    "soutien", "merci", "unterstützung", "danke", "förderung",
)
NEGATIVE_WORDS = (
    "shameful", "shame", "oppose", "opposes", "against", "bad", "corrupt", "fail", "failed",
    "failure", "disgrace", "scandal", "waste", "wrong", "terrible", "rechazo", "vergüenza",
    "honte", "skandal", "schande",
)


# Standard errors that a learned word's odds must lie from even ones.
LEAST_Z = 4.0
# Weakest polarity worth a score.
LEAST_POLARITY = 0.3


def post_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, with empty strings where a text starts or ends with other signs."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def sentiment_score(text_col: str = "text") -> F.Column:
    """Sum of word polarities of a text (0 when no scored word occurs); JVM-side, no join."""
    lexicon = F.create_map(*[x for w in POSITIVE_WORDS for x in (F.lit(w), F.lit(1))],
                           *[x for w in NEGATIVE_WORDS for x in (F.lit(w), F.lit(-1))])
    scores = F.transform(post_words(F.col(text_col)), lambda w: F.coalesce(F.element_at(lexicon, w), F.lit(0)))
    return F.aggregate(scores, F.lit(0), lambda acc, v: acc + v)


def member_sentiment(posts: DataFrame, roster: DataFrame, polarities: DataFrame | None = None) -> DataFrame:
    """Per member mentioned: distinct posts, how many score positive, negative and neutral, and
    the mean score. ``polarities`` (word, polarity) adds learned words to the listed ones."""
    return mean_tones(new_tones(roster, polarities)(member_mentions(posts, roster)))


def new_tones(roster: DataFrame, polarities: DataFrame | None = None):
    """Posts, their kinds and their summed score for each member that one micro-batch of member_mentions adds."""
    def tones(mentions: DataFrame) -> DataFrame:
        scored = mentions.withColumn("score", sentiment_score().cast("double"))
        if polarities is not None:
            words = mentions.select("phrase", "post_id", F.explode(post_words(F.col("text"))).alias("word"))
            learned = words.join(polarities, "word").groupBy("phrase", "post_id").agg(F.sum("polarity").alias("learned"))
            scored = (scored.join(learned, ["phrase", "post_id"], "left")
                      .withColumn("score", F.col("score") + F.coalesce("learned", F.lit(0.0))))
        score = F.col("score")
        return of_members(scored.groupBy("phrase").agg(
            F.count("*").alias("posts"), F.count_if(score > 0).alias("positive"), F.count_if(score < 0).alias("negative"),
            F.count_if(score == 0).alias("neutral"), F.sum("score").alias("total")), roster)
    return tones


def mean_tones(tones: DataFrame) -> DataFrame:
    """The stored additions of new_tones as one row per member."""
    kinds = ("posts", "positive", "negative", "neutral")
    return tones.groupBy("line_no", "phrase").agg(*[F.sum(k).alias(k) for k in kinds], (F.sum("total") / F.sum("posts")).alias("mean_score"))


def learned_polarities(posts: DataFrame, least_z: float = LEAST_Z, least: float = LEAST_POLARITY) -> DataFrame:
    """(word, polarity): words that keep company with the listed words of one side, from -1 to 1.

    Posts that lean one way by the listed words stand in for labelled ones. A word's polarity comes
    from the log ratio of its odds in kind and in angry posts, each post counting a word once. The
    ratio is taken within each language and then averaged by certainty, as words of a language in
    which people complain more would all look angry otherwise. Words stay if their ratio lies
    ``least_z`` standard errors from zero and their polarity reaches ``least``; listed words have their
    score already. Posts without a language, or leaning neither way, teach nothing.
    """
    leaning = (posts.where(F.col("text").isNotNull() & (F.col("lang") != "und")).dropDuplicates(["post_id"])
               .select("lang", F.array_distinct(post_words(F.col("text"))).alias("words"), F.sign(sentiment_score()).alias("side")).where("side != 0"))
    kind, angry = F.count_if(F.col("side") > 0), F.count_if(F.col("side") < 0)
    sides = leaning.groupBy("lang").agg(kind.alias("kind_posts"), angry.alias("angry_posts")).where("kind_posts > 0 and angry_posts > 0")
    listed = F.array(*[F.lit(w) for w in ("", *POSITIVE_WORDS, *NEGATIVE_WORDS)])
    counts = (leaning.select("lang", "side", F.explode(F.array_except("words", listed)).alias("word"))
              .groupBy("lang", "word").agg(kind.alias("kind"), angry.alias("angry")).join(sides, "lang"))
    # Half a post is added to every count, so that a word seen on one side only has finite odds.
    cells = [F.col("kind") + 0.5, F.col("kind_posts") - F.col("kind") + 0.5, F.col("angry") + 0.5, F.col("angry_posts") - F.col("angry") + 0.5]
    ratio = F.log(cells[0] * cells[3] / (cells[1] * cells[2]))
    certainty = 1 / sum((1 / c for c in cells), F.lit(0.0))
    words = counts.groupBy("word").agg((F.sum(ratio * certainty) / F.sum(certainty)).alias("ratio"), F.sum(certainty).alias("certainty"))
    polarity = F.tanh(F.col("ratio") / 2)
    return (words.where((F.abs("ratio") * F.sqrt("certainty") >= least_z) & (F.abs(polarity) >= least))
            .select("word", polarity.alias("polarity")))


def post_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tone of the posts about each member. Word polarities are learned from all posts at hand when the stream starts."""
    roster = read_table(spark, base_dir, "house_members")
    polarities = stored(learned_polarities(read_table(spark, base_dir, "posts")), "polarities")
    added = runner.run_batches(spark, member_mentions(_posts(spark, base_dir), roster), "post-sentiment", new_tones(roster, polarities),
                               schema="line_no long, phrase string, posts long, positive long, negative long, neutral long, total double")
    return mean_tones(added)
