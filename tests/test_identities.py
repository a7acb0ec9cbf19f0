"""Donor identities on made-up donations: misspelt names, namesakes and hints that tell nothing."""

import random

from civiclink.operators.identity import shared_links
from civiclink.plans.identities import identified_donations

SCHEMA = "transaction_id string, donor string, donor_zip string, employer string"


def found(spark, rows):
    table = spark.createDataFrame([(f"t{i}", *row) for i, row in enumerate(rows)], SCHEMA)
    got = identified_donations(table).collect()
    assert sorted(r.transaction_id for r in got) == sorted(f"t{i}" for i in range(len(rows)))
    return {r.transaction_id: (r.identity, r.identity_name) for r in got}


def crowd(rng, people=400):
    """Donors who each give several times, mostly from one place and with one employer. ANN SMITH is a common name."""
    given, family = [f"GIVEN{chr(65 + i)}" for i in range(20)], [f"FAMILY{chr(65 + i // 26)}{chr(65 + i % 26)}" for i in range(150)]
    rows = []
    for i in range(people):
        name = "SMITH, ANN" if i % 8 == 0 else f"{rng.choice(family + ['SMITH'] * 40)}, {rng.choice(given + ['ANN'] * 6)}"
        home, work = f"{10000 + i}", f"Firm {i % 90}"
        rows += [(name, home if rng.random() < 0.9 else f"{rng.randrange(10000, 99999)}-1234", work if rng.random() < 0.8 else "Retired")
                 for _ in range(rng.randint(2, 5))]
    return rows


def test_spellings_join_and_namesakes_stay_apart(spark):
    rows = crowd(random.Random(2))
    first = len(rows)
    rows += [("QUILLFEATHER, BARNABY", "77777", "Inkwell")] * 3 + [("Barnaby Quilfeather", "77777-0001", "Inkwell"), ("QUILLFEATHER, BARNABY J.", "77777", None),
             ("QUILLFEATHER, BARNABY", "11111", "Other"), ("QUILLFEATHEN, BARNABY", "33333", "Elsewhere")]
    rows += [("SMITH, ANN", "55501", "Mill A")] * 2 + [("SMITH, ANN", "55502", "Mill B")] * 2
    rows += [("HOLLOWBROOK, EDMUND A", "66601", "Forge"), ("HOLLOWBROOK, EDMUND B", "66601", "Forge")]
    rows += [(None, "55501", "Mill A"), ("", None, None), ("---", None, None)]
    got = found(spark, rows)
    one = [got[f"t{first + i}"] for i in range(6)]
    assert set(one) == {(one[0][0], "QUILLFEATHER, BARNABY")}
    assert got[f"t{first + 6}"][0] != one[0][0]
    a, b, c, d = (got[f"t{first + 7 + i}"][0] for i in range(4))
    assert a == b != c == d
    assert got[f"t{first + 11}"] != got[f"t{first + 12}"]
    nameless = {got[f"t{first + 13 + i}"][0] for i in range(3)}
    assert not nameless & {a, c, one[0][0]}


def test_hints_at_random_do_not_split_a_donor(spark):
    rng = random.Random(5)
    rows = [(f"FAMILY{i % 97}X, GIVEN{i % 31}Y", str(rng.randrange(10000, 99999)), f"Firm {rng.randrange(9)}") for i in range(3000)]
    got = found(spark, rows)
    assert len({identity for identity, _ in got.values()}) == len({row[0] for row in rows})


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_only_links_that_join_something_are_followed(spark):
    links = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), ("c", "y"), ("c", "z")], "node string, hub string")
    assert sorted(tuple(r) for r in shared_links(links).select("node", "hub").collect()) == [("b", "y"), ("c", "y")]
