"""Quality rules kept as a ledger: every rule is measured once, policies are read off its bits.

``ledger`` stores, for each text, what was measured and one failure bit per rule. A policy is a
named, versioned set of rules; applying it, or counting what each rule rejects on its own, only
compares bits and never reads a text again. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclink.sources.tables import table_path

SPACE = " \t\n\x0b\f\r"

#: Rule name -> failure condition over the measurements. A rule's bit is its position here: new
#: rules go at the end, so that stored ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
}
BASE_RULES = ("few_words", "repeated_words")
#: Policy version -> the rules that reject a document. Versions are never changed, only added.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE_RULES,
    "2027-01": tuple(RULES),
}
CURRENT_POLICY = "2027-01"


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in ``words``.

    A sort by hash brings equal windows together; neighbours with one hash are compared word by word.
    """
    window = lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place"))

    def same(x: Column, y: Column) -> Column:
        equal = lambda k: F.get(words, x["place"] + k) == F.get(words, y["place"] + k)
        return F.coalesce((x["hash"] == y["hash"]) & equal(0) & equal(1) & equal(2), F.lit(False))

    found = let(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)),
                lambda c: F.filter(c, lambda x, i: same(x, F.get(c, i - 1)) | same(x, F.get(c, i + 1))))
    places = F.flatten(F.transform(found, lambda x: F.array(x["place"], x["place"] + 1, x["place"] + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(F.size(F.array_distinct(places))).cast("long")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its measurements and ``failures``, a bitmask with one bit per rule of RULES.

    A null text counts as empty. Measured columns replace columns of the same name.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    measured = F.struct(
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("words"),
        let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")
    place = {"n_words": "words.n_words", "word_chars": "words.word_chars", "n_repeat_words": "words.n_repeat_words",
             "n_lines": "lines.n_lines", "n_dup_lines": "lines.n_dup_lines"}
    out = docs.withColumn("_measured", measured)
    out = out.withColumns({name: F.col(f"_measured.{place.get(name, name)}") for name in names}).drop("_measured")
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    return out.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the given rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def passes(rules: tuple[str, ...], failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the given rules."""
    return F.col(failures).bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablation(entries: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """(rule, failed, only_this, kept_without): what each rule of a policy rejects, alone and together.

    ``only_this`` counts rows that no other rule of the policy rejects: they would come back
    without the rule, which makes ``kept_without`` rows in all.
    """
    rules = POLICIES[version]
    mask, seen = policy_mask(rules), F.col("failures").bitwiseAND(F.lit(policy_mask(rules)))
    counts = entries.groupBy(seen.alias("failures")).agg(F.count("*").alias("rows"))
    kept = F.sum(F.when(F.col("failures") == 0, F.col("rows")).otherwise(0))
    row = lambda rule: F.struct(
        F.lit(rule).alias("rule"),
        F.sum(F.when(F.col("failures").bitwiseAND(F.lit(policy_mask((rule,)))) != 0, F.col("rows")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("failures") == policy_mask((rule,)), F.col("rows")).otherwise(0)).alias("only_this"),
        (kept + F.sum(F.when(F.col("failures") == policy_mask((rule,)), F.col("rows")).otherwise(0))).alias("kept_without"))
    return counts.agg(F.array(*[row(rule) for rule in rules]).alias("rows")).select(F.inline("rows")).na.fill(0)


def reject_low_quality(docs: DataFrame, text: str = "text", version: str = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass a policy, with their columns as they came."""
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    return ledger(rows).where(passes(POLICIES[version])).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of every document and whether the current policy keeps it."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    failed = ~passes(BASE_RULES)
    return ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & passes(POLICIES[CURRENT_POLICY])).alias("kept"), "n_lines", "n_capitals", "failures")
