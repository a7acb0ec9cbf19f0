"""Sets of members supported together against a count of all sets."""

import random
from collections import Counter
from itertools import combinations

from civiclink.plans.baskets import frequent_sets


def test_equals_a_count_of_all_sets(spark):
    rng = random.Random(8)
    blocs = [rng.sample(range(12), k=rng.randint(2, 5)) for _ in range(6)]
    given = {f"d{i}": set(rng.choice(blocs)) | set(rng.sample(range(12), k=rng.randrange(3))) for i in range(300)}
    links = spark.createDataFrame([(m, d) for d, members in given.items() for m in members], "line_no long, donor string")
    counts = Counter(s for members in given.values() for k in range(2, len(members) + 1) for s in combinations(sorted(members), k))
    for least, one_in in ((20, 500), (5, 10)):
        got = {tuple(r.members): r.donors for r in frequent_sets(links, least, one_in).collect()}
        assert got == {s: n for s, n in counts.items() if n >= max(least, 300 / one_in)} and got
    assert frequent_sets(links, 301).collect() == frequent_sets(links.where("false")).collect() == []
