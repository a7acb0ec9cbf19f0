"""Which records are of the same person or organisation when only names and hints tell.

Names alone mislead both ways: one donor is spelled in several ways, and different donors share a
name. Each possible link is therefore weighed. Against it stands the number of other bearers that
a name would have if its words combined at random: large for a common name, far below one for a
rare one. For it stands each hint (a zip code, an employer) that the records share, by how much more
often one donor's records agree in it than chance would have it. How often that is, the table itself
tells, so a hint that says nothing about a donor weighs nothing.

No two records are compared. Whatever is judged to link records is a value that they share, such as
a name, or a name together with a zip code, and the identities are the connected components.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclink.functions.text import ASCII_PUNCT
from civiclink.operators.graph import connected_components
from civiclink.session import stored

# One record in fifty spells its name differently from the donor's other records.
MISSPELLED = 0.02
# Words from this length on may be misspelled; shorter ones differ by a letter too easily.
SPELLED_LETTERS = 4


def name_words(column: str) -> Column:
    """A name's lower-cased words without ASCII punctuation, sorted, so that their order does not matter."""
    words = F.split(F.regexp_replace(F.lower(column), ASCII_PUNCT, " "), r"\s+")
    return F.array_sort(F.filter(F.coalesce(words, F.array().cast("array<string>")), lambda w: w != ""))


def spellings(words: Column) -> Column:
    """The name without initials, and that name with any one letter of a longer word left out.

    Two names share one of these when a letter was added, dropped or replaced.
    """
    full = F.filter(words, lambda w: F.length(w) > 1)

    def without_a_letter(word: Column, i: Column) -> Column:
        others = F.concat(F.slice(full, F.lit(1), i), F.slice(full, i + 2, F.size(full)))
        shorter = F.transform(F.sequence(F.lit(1), F.length(word)),
                              lambda k: F.concat(F.substring(word, F.lit(1), k - 1), F.substring(word, k + 1, F.length(word))))
        return F.when(F.length(word) >= SPELLED_LETTERS, F.transform(
            shorter, lambda s: F.array_join(F.array_sort(F.concat(others, F.array(s))), " "))).otherwise(F.array().cast("array<string>"))

    return F.when(F.size(full) > 1, F.array_distinct(F.concat(F.array(F.array_join(full, " ")), F.flatten(F.transform(full, without_a_letter)))))


def _bearers(names: DataFrame) -> DataFrame:
    """(name, bearers): log of how many bearers the name would have if its words combined at random."""
    words = names.select("name", F.explode(F.array_distinct("words")).alias("word"))
    total = F.lit(float(max(names.count(), 1)))
    shares = words.groupBy("word").agg(F.log(F.count("*") / total).alias("share"))
    return words.join(shares, "word").groupBy("name").agg((F.log(total) + F.sum("share")).alias("bearers"))


def _hint_weights(records: DataFrame, hint: str) -> tuple[DataFrame, float]:
    """(hint, weight) for its values: the log odds that speak for one donor when two records share the
    value, and the log odds, at most 0, when they have different values."""
    known = records.where(F.col(hint) != "")
    by_name = known.groupBy("name", hint).agg(F.sum("n").alias("n"))
    pairs = by_name.groupBy("name").agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("same"), F.sum("n").alias("n")).where("n > 1")
    agree = pairs.agg(F.avg(F.col("same") / (F.col("n") * (F.col("n") - 1)))).first()[0] or 0.0
    total = known.agg(F.sum("n")).first()[0] or 1
    values = known.groupBy(hint).agg((F.sum("n") / total).alias("share"))
    chance = values.agg(F.sum(F.col("share") * F.col("share"))).first()[0] or 0.0
    against = min(0.0, math.log(max(1 - agree, 1e-6) / max(1 - chance, 1e-6)))
    weight = F.greatest(F.lit(0.0), F.log(F.lit(max(agree, 1e-12)) / F.col("share")))
    # Stored, its size is known, so that a short list of values is sent to the records and not they to it.
    return stored(values.select(hint, weight.alias("weight")), "donor-weights"), against


def shared_links(links: DataFrame) -> DataFrame:
    """The ``links`` (node, hub) to hubs that several nodes have; the others, most of them, join nothing."""
    hubs = links.groupBy("hub").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return links.join(stored(hubs.select("hub"), "donor-hubs"), "hub")


def same_donor(records: DataFrame, hints: list[str]) -> DataFrame:
    """(donor, hints, identity) for every distinct combination of ``donor`` and ``hints`` in ``records``.

    ``records`` has one row per donation; its columns are texts. ``identity`` is the same text for
    all combinations that are judged to be one donor. Records without a name are joined to none.
    """
    records = records.groupBy("donor", *hints).agg(F.count("*").alias("n"))
    for column in hints:
        records = records.withColumn(column, F.coalesce(column, F.lit("")))
    records = stored(records.withColumn("name", F.array_join(name_words("donor"), " ")), "donor-records")
    names = stored(records.where("name != ''").select("name").distinct().withColumn("words", F.split("name", " ")), "donor-names")
    weights = {hint: _hint_weights(records, hint) for hint in hints}
    against = float(sum(w for _, w in weights.values()))
    # A name that hardly anyone else can have is one donor, whatever the hints say.
    known = stored(_bearers(names).withColumn("alone", -F.col("bearers") + F.lit(against) >= 0), "donor-bearers")
    node = F.when(F.col("alone"), F.col("name")).otherwise(F.concat_ws("|", "name", *hints))
    nodes = stored(records.join(known, "name", "left"), "donor-nodes").withColumn("node", node)

    # Only names that share a spelling with another one can be misspelt forms of each other.
    initials = F.array_join(F.filter("words", lambda w: F.length(w) == 1), " ")
    forms = names.select("name", F.nullif(initials, F.lit("")).alias("initials"), F.explode(spellings(F.col("words"))).alias("form"))
    shared = forms.groupBy("form").agg(F.count("*").alias("names"), F.count_distinct("initials").alias("kinds")).where("names > 1")
    # Where initials contradict each other, only names with the same ones are forms of each other.
    forms = stored(forms.join(shared, "form").select(
        "name", F.when(F.col("kinds") > 1, F.concat_ws("|", "form", F.coalesce("initials", F.lit("")))).otherwise(F.col("form")).alias("form")), "donor-forms")
    links = []
    for hint in hints:
        told = nodes.where((F.col("name") != "") & (F.col(hint) != "")).join(weights[hint][0], hint).withColumn(
            "odds", F.col("weight") - F.col("bearers"))
        hub = lambda text: F.concat_ws("|", F.lit(hint), hint, text)
        links.append(told.where(~F.col("alone") & (F.col("odds") >= 0)).select("node", hub("name").alias("hub")))
        links.append(told.where(F.col("odds") + F.log(F.lit(MISSPELLED)) >= 0).select("node", "name", hint).distinct()
                     .join(forms, "name").select("node", hub("form").alias("hub")))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    groups = stored(connected_components(shared_links(stored(found, "donor-links")), "node", "hub"), "donor-groups")
    return nodes.join(groups, "node", "left").select("donor", *hints, "n", F.coalesce("component", "node").alias("identity"))
