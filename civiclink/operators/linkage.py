"""Record linkage: tie votes and donations to roster members through names alone.

Two rules are implemented, each over distinct names so a name shared by millions of rows is
matched once:

* **unique surname** — a short name ``Surname`` or ``Surname (ST)`` names the single roster row
  whose surname key (and state, when given) equals it; zero or several candidates is no match.
  The roster is first reduced to counts per key and per (key, state), so the join never pairs a
  name with every namesake.
* **token overlap** — a free-text recipient names the first roster row (lowest line number)
  enough of whose name tokens occur in it as substrings. Substring tests are blocked by
  trigrams: a token can only occur in a text holding all of its trigrams, so each token is joined
  only to the texts containing its rarest trigram, and tokens with a trigram found in no text are
  dropped before any join. Matching then pairs a text only with rows whose rarest tokens it
  holds, so common given names never multiply texts by rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclink.session import checkpoint_dir, stored
from civiclink.functions.text import (
    name_tokens, roster_key, squash, state_qualifier, surname_term, tokens_needed, trigrams)

# Tokens shorter than this never score; every scoring token therefore has a trigram.
MIN_TOKEN_CHARS = 3
# Distinct roster tokens (some tens of bytes each) that are sent to every task; more are joined by shuffle.
BROADCAST_TOKENS = 500_000
# Scoring tokens of a roster row up to which all of its sets of tokens are written out.
SET_TOKENS = 8


# ---------------------------------------------------------------------------------------------
# unique surname rule


def short_name_terms(names: DataFrame, name_col: str = "short_name", within: tuple[str, ...] = ()) -> DataFrame:
    """(within, name, term, qualifier, bad_format) for each row of ``names``."""
    c = F.col(name_col)
    return names.select(
        *within,
        c.alias(name_col),
        surname_term(c).alias("term"),
        state_qualifier(c).alias("qualifier"),
        ((F.instr(c, "(") > 0) & ~(F.instr(c, ")") > F.instr(c, "("))).alias("bad_format"),
    )


def roster_terms(roster: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """(within, line_no, full_name, state, term) with the roster's surname key as ``term``."""
    return roster.select(*within, "line_no", "full_name", "state", roster_key("full_name").alias("term"))


def short_name_candidates(names: DataFrame, roster: DataFrame,
                          name_col: str = "short_name", within: tuple[str, ...] = ()) -> DataFrame:
    """For each distinct name: its term and qualifier, the number of roster rows it could mean,
    and the single candidate's line number when there is exactly one.

    The roster is reduced to (term, state, rows, first line) before the join, so a name meets
    at most one row per state of its surname, never every namesake. ``within`` lists columns of
    both tables, such as a session, that must be equal too.
    Columns: within, name_col, term, qualifier, bad_format, candidates, line_no.
    """
    parsed = short_name_terms(names.select(*within, name_col).distinct(), name_col, within)
    by_state = (roster_terms(roster, within).groupBy(*within, "term", "state")
                .agg(F.count("*").alias("n"), F.min("line_no").alias("first")))
    joined = parsed.join(by_state, [*within, "term"], "left")
    counts = F.col("qualifier").isNull() | (F.col("state") == F.col("qualifier"))
    grouped = joined.groupBy(*within, name_col).agg(
        F.first("term").alias("term"), F.first("qualifier").alias("qualifier"),
        F.first("bad_format").alias("bad_format"),
        F.coalesce(F.sum(F.when(counts, F.col("n"))), F.lit(0)).cast("long").alias("candidates"),
        F.min(F.when(counts, F.col("first"))).alias("first"))
    return grouped.select(
        *within, name_col, "term", "qualifier", "bad_format", "candidates",
        F.when(F.col("candidates") == 1, F.col("first")).alias("line_no"))


def unique_name_match(names: DataFrame, roster: DataFrame,
                      name_col: str = "short_name") -> DataFrame:
    """Each distinct name with exactly one roster candidate: (name, line_no, full_name)."""
    matched = (short_name_candidates(names, roster, name_col)
               .where(F.col("candidates") == 1)
               .select(name_col, "line_no"))
    return matched.join(roster.select("line_no", "full_name"), "line_no").select(
        name_col, "line_no", "full_name")


# ---------------------------------------------------------------------------------------------
# token overlap rule


def roster_match_tokens(roster: DataFrame) -> DataFrame:
    """(line_no, full_name, tokens, need) for each roster row."""
    return (roster.select("line_no", "full_name", name_tokens("full_name").alias("tokens"))
            .withColumn("need", tokens_needed("tokens")))


def _occurrences(roster_tokens: DataFrame) -> DataFrame:
    """(line_no, pos, token) for each scoring entry of each roster row's token list."""
    return (roster_tokens
            .select("line_no", F.posexplode("tokens").alias("pos", "token"))
            .where(F.length("token") >= MIN_TOKEN_CHARS))


def token_hits(texts: DataFrame, occurrences: DataFrame, text_col: str = "squashed",
               with_rarity: bool = False):
    """Every distinct (text, token) where a roster token occurs in a text.

    Each token is joined only to the texts holding its rarest trigram (frequencies taken over the
    texts), and tokens with a trigram no text holds are dropped first; the substring test then
    confirms each candidate. With ``with_rarity`` it also returns (token, freq): the number of
    texts holding the token's rarest trigram, an upper bound on the texts holding the token.
    """
    text_grams = texts.select(text_col, F.explode(trigrams(text_col)).alias("gram"))
    gram_freq = text_grams.groupBy("gram").agg(F.count("*").alias("freq"))
    tokens = occurrences.select("token").distinct()
    token_grams = (tokens.select("token", F.size(trigrams("token")).alias("grams"),
                           F.explode(trigrams("token")).alias("gram")))
    blocks = (token_grams.join(gram_freq, "gram")
              .groupBy("token")
              .agg(F.count("*").alias("found"), F.first("grams").alias("grams"),
                   F.min_by("gram", F.struct("freq", "gram")).alias("gram"))
              .where(F.col("found") == F.col("grams"))
              .select("token", "gram"))
    # With the tokens at hand in every task, no text is shuffled once per trigram.
    if tokens.count() <= BROADCAST_TOKENS:
        blocks = F.broadcast(blocks)
    hits = (text_grams.join(blocks, "gram")
            .where(F.col(text_col).contains(F.col("token")))
            .select(text_col, "token"))
    if not with_rarity:
        return hits
    rarity = blocks.join(gram_freq, "gram").select("token", "freq")
    return hits, rarity


def token_scores(texts: DataFrame, roster_tokens: DataFrame, text_col: str = "squashed") -> DataFrame:
    """Every (text, line_no, score) with score >= 1.

    ``texts`` holds distinct squashed texts; ``roster_tokens`` comes from roster_match_tokens.
    A score counts the roster row's tokens of three or more characters that occur in the text,
    each entry of the token list separately. This pairs a text with every row sharing any token, so it
    suits few rows only; matching uses qualifying_scores.
    """
    occurrences = _occurrences(roster_tokens)
    return (token_hits(texts, occurrences, text_col).join(occurrences, "token")
            .groupBy(text_col, "line_no")
            .agg(F.count("*").cast("int").alias("score")))


def token_sets(roster_tokens: DataFrame) -> DataFrame:
    """(tokens, score): every set of scoring tokens that some roster row holds, as sorted text, and the highest
    score that it gives. Names in common, such as a given name, are one set however many rows hold them."""
    entries = (_occurrences(roster_tokens).groupBy("line_no", "token").agg(F.count("*").cast("int").alias("times"))
               .groupBy("line_no").agg(F.sort_array(F.collect_list(F.struct("token", "times"))).alias("entries")))
    none = F.array(F.struct(F.lit("").alias("tokens"), F.lit(0).alias("score")))
    sets = F.aggregate("entries", none, lambda known, e: F.concat(known, F.transform(known, lambda k: F.struct(
        F.concat(k["tokens"], F.lit(" "), e["token"]).alias("tokens"), (k["score"] + e["times"]).alias("score")))))
    return (entries.select("entries").distinct().select(F.explode(sets).alias("s")).where("s.tokens != ''")
            .groupBy("s.tokens").agg(F.max("s.score").alias("score")))


def best_scores(texts: DataFrame, roster_tokens: DataFrame, text_col: str = "squashed") -> DataFrame:
    """(text, best_score): the highest score of any roster row, for texts where one scores.

    A text's tokens are put together one by one as long as some row holds them all, so a text meets each
    set of tokens once, not every row that shares a name with it. Rows of more than SET_TOKENS tokens have
    too many sets; the few there are are scored one by one.
    """
    scoring = F.size(F.array_distinct(F.filter("tokens", lambda t: F.length(t) >= MIN_TOKEN_CHARS)))
    long_rows = roster_tokens.where(scoring > SET_TOKENS)
    roster_tokens = roster_tokens.where(scoring <= SET_TOKENS)
    hits = stored(token_hits(texts, _occurrences(roster_tokens), text_col).distinct(), "token-hits")
    sets = stored(token_sets(roster_tokens), "token-sets")
    found = [] if long_rows.isEmpty() else [token_scores(texts, long_rows, text_col).select(text_col, "score")]
    held = hits.select(text_col, F.col("token").alias("last"), F.concat(F.lit(" "), "token").alias("tokens"))
    while True:
        held = stored(held.join(sets, "tokens"), "held-sets")
        found.append(held.select(text_col, "score"))
        if held.isEmpty():
            break
        held = held.join(hits, text_col).where("token > last").select(
            text_col, F.col("token").alias("last"), F.concat("tokens", F.lit(" "), "token").alias("tokens"))
    return reduce(DataFrame.unionByName, found).groupBy(text_col).agg(F.max("score").alias("best_score"))


def qualifying_scores(texts: DataFrame, roster_tokens: DataFrame, text_col: str = "squashed") -> DataFrame:
    """Every (text, line_no, score) with score >= need, without pairing texts with every row that
    merely shares a common token.

    A row with s scoring tokens and threshold need can miss at most s - need of them, so any
    s - need + 1 of its tokens include one the text holds. Each row therefore proposes only the
    texts holding one of its s - need + 1 rarest tokens (a common given name never generates
    pairs on its own), and each proposed pair is scored exactly.
    """
    occurrences = _occurrences(roster_tokens)
    hits, rarity = token_hits(texts, occurrences, text_col, with_rarity=True)
    scoring = F.size(F.filter("tokens", lambda t: F.length(t) >= MIN_TOKEN_CHARS))
    needs = roster_tokens.select("line_no", "tokens", "need", scoring.alias("scoring"))
    # Tokens no text can hold have no rarity row and rank first (they generate nothing).
    ranked = (occurrences.join(rarity, "token", "left")
              .withColumn("freq", F.coalesce("freq", F.lit(0)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("line_no").orderBy("freq", "pos"))))
    generators = (ranked.join(needs.select("line_no", "need", "scoring"), "line_no")
                  .where(F.col("rank") <= F.col("scoring") - F.col("need") + 1)
                  .select("line_no", "token"))
    candidates = hits.join(generators, "token").select(text_col, "line_no").distinct()
    text = F.col(text_col)
    score = F.size(F.filter("tokens", lambda t: (F.length(t) >= MIN_TOKEN_CHARS) & text.contains(t)))
    return (candidates.join(needs.drop("scoring"), "line_no")
            .select(text_col, "line_no", score.cast("int").alias("score"), "need")
            .where(F.col("score") >= F.col("need"))
            .select(text_col, "line_no", "score"))


def token_overlap_summary(texts: DataFrame, roster: DataFrame, text_col: str = "squashed",
                          exact_best: bool = True) -> DataFrame:
    """Per distinct text: line_no of the first roster row reaching its need (or null), the number
    of rows reaching it, and the best score over all rows (0 when none scores).

    With ``exact_best`` off, only qualifying pairs are scored, which is all matching needs;
    best_score is then the best qualifying score (0 when none qualifies).
    Columns: text_col, line_no, qualifying, best_score.
    """
    tokens = roster_match_tokens(roster)
    per_text = qualifying_scores(texts, tokens, text_col).groupBy(text_col).agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("qualifying"), F.max("score").alias("best_score"))
    if exact_best:
        per_text = best_scores(texts, tokens, text_col).join(per_text.drop("best_score"), text_col, "left")
    return (texts.select(text_col).join(per_text, text_col, "left")
            .select(text_col, "line_no",
                    F.coalesce("qualifying", F.lit(0)).cast("long").alias("qualifying"),
                    F.coalesce("best_score", F.lit(0)).cast("int").alias("best_score")))


def recipient_summary(recipients: DataFrame, roster: DataFrame,
                      text_col: str = "recipient", materialize: bool = True,
                      exact_best: bool = True) -> DataFrame:
    """Token-overlap result for each distinct non-null text of ``recipients``.

    Texts that squash to the same string are matched once. Columns: text_col, squashed,
    line_no, qualifying, best_score.
    """
    # The distinct texts feed four branches of the plan; materialising them once means the
    # (large) source is scanned once for them instead of once per branch. A source that is
    # already materialised needs no second copy.
    distinct = (recipients.select(text_col).where(F.col(text_col).isNotNull()).distinct()
                .withColumn("squashed", squash(text_col)))
    if materialize:
        checkpoint_dir(recipients.sparkSession)
        distinct = distinct.checkpoint()
    summary = token_overlap_summary(distinct.select("squashed").distinct(), roster,
                                    exact_best=exact_best)
    return distinct.join(summary, "squashed").select(
        text_col, "squashed", "line_no", "qualifying", "best_score")


def token_overlap_match(recipients: DataFrame, roster: DataFrame,
                        text_col: str = "recipient", materialize: bool = True) -> DataFrame:
    """Each distinct matched text with its member: (text, line_no, full_name)."""
    matched = (recipient_summary(recipients, roster, text_col, materialize, exact_best=False)
               .where(F.col("line_no").isNotNull()))
    return matched.join(roster.select("line_no", "full_name"), "line_no").select(
        text_col, "line_no", "full_name")
