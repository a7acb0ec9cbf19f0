"""Profiles from stored summaries against a scan of all donations, month by month."""

import re
from collections import Counter

from pyspark.sql import functions as F

from civiclink.functions.text import donation_day
from civiclink.plans.donations import keyword_rows
from civiclink.plans.summaries import ProfileStore
from civiclink.sources.tables import SCHEMAS, read_table


def check(profiles, kept):
    """Every profile is near that of all ``kept`` rows (month, donor, recipient, amount) up to its month."""
    assert [p.month for p in profiles] == sorted({r[0] for r in kept}, key=lambda m: m or "")
    for p in profiles:
        rows = [r for r in kept if (r[0] or "") <= (p.month or "")]
        amounts = sorted(int(r[3]) for r in rows if re.fullmatch("[+-]?[0-9]+", r[3]) and -2**31 <= int(r[3]) < 2**31)
        assert (p.rows, p.max_amount, p.unparsed) == (len(rows), amounts[-1] if amounts else None, len(rows) - len(amounts))
        for column, estimate, top in ((1, p.donors_estimate, p.top_donor), (2, p.recipients_estimate, p.top_recipient)):
            counts = Counter(r[column] for r in rows)
            assert abs(estimate - len(counts)) <= 0.05 * len(counts)
            assert counts[top] >= max(counts.values()) - 0.001 * len(rows)
        n = len(amounts)
        places = [i for i, a in enumerate(amounts, 1) if a == p.median_amount]
        assert min(abs(i - n / 2) for i in places) <= 1 + n / 100 if n else p.median_amount is None


def test_months_in_any_order_and_loaded_again(spark, sf001, scratch):
    donations = read_table(spark, sf001, "donations").withColumn("month", F.date_format(donation_day("date"), "yyyy-MM"))
    kept = [tuple(r) for r in keyword_rows(donations).select("month", "donor", "recipient", "amount").collect()]
    store = ProfileStore(f"{scratch}/months")
    late = F.coalesce(F.col("month") >= "2025-09", F.lit(False))
    store.load(donations.where(late))
    store.load(donations.where(F.col("month") == "2025-03").limit(5))
    store.load(donations.where(~late))
    check(store.profiles(spark).orderBy(F.asc_nulls_first("month")).collect(), kept)


def test_a_month_without_amounts(spark, scratch):
    row = dict(transaction_id="t", cycle="", date="2025-02-30", donor="A Donation", recipient="B", amount="n/a")
    table = spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS["donations"].names)], SCHEMAS["donations"])
    store = ProfileStore(f"{scratch}/months")
    store.load(table)
    check(store.profiles(spark).collect(), [(None, "A Donation", "B", "n/a")])
