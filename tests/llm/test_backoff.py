"""Backoff scores against a dictionary-based model of made-up texts."""

import math
import random
from collections import Counter

import pytest

from civiclink.llm.backoff import END, RELIABLE, SPARE, discounts, score_texts

assert END  # the end token is a word of its own


class Katz:
    """The same model with plain dictionaries."""

    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in [*t, "</s>"])
        self.pairs = Counter(p for t in texts for p in zip(["<s>", *t], [*t, "</s>"]))
        self.before = Counter(p[0] for p in self.pairs.elements())
        self.total = sum(self.words.values())
        sizes = lambda counts: [sum(c == r for c in counts.values()) for r in range(1, RELIABLE + 2)]
        word, self.pair = discounts(sizes(self.words)), discounts(sizes(self.pairs))
        mass = {w: c * (word[c] if c <= RELIABLE else 1) / self.total for w, c in self.words.items()}
        self.unseen = sum(c * (1 - word[c]) for c in self.words.values() if c <= RELIABLE) / self.total or 0.5 / (self.total + 0.5)
        scale = (1 - self.unseen) / sum(mass.values())
        self.single = {w: m * scale for w, m in mass.items()}

    def share(self, a, b):
        count = self.pairs[a, b]
        return count * (self.pair[count] if count <= RELIABLE else 1) / (self.before[a] + SPARE)

    def chance(self, a, b):
        if self.pairs[a, b]:
            return self.share(a, b)
        after = [y for x, y in self.pairs if x == a]
        weight = (1 - sum(self.share(a, y) for y in after)) / (1 - sum(self.single[y] for y in after))
        return weight * self.single.get(b, self.unseen)


def made_up_rows(seed, texts):
    rng = random.Random(seed)
    words = ["the", "of", *(f"w{i}" for i in range(40))]
    rows = [(i, " ".join(rng.choices(words, [30, 20] + [1] * 40, k=rng.randrange(0, 30)))) for i in range(texts)]
    return rows + [(texts, None), (texts + 1, "never seen The words"), (None, "the end")]


@pytest.mark.parametrize("texts", [60, 3])
def test_equals_dictionary_model(spark, texts):
    rows = made_up_rows(texts, texts)
    trains = lambda key: key is None or (key % 4 != 0 and key <= texts)
    split = [(k, (t or "").lower().split()) for k, t in rows]
    model = Katz([w for k, w in split if trains(k)])
    for first in ["<s>", "the", "w1", "nowhere"]:  # probabilities after any word sum to one
        assert math.isclose(sum(model.chance(first, w) for w in [*model.words, "<new>"]), 1)
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), trains).collect()}
    assert len(got) == len(rows)
    for key, words in split:
        tokens = [*words, "</s>"]
        row = got[key]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), model.total)
        assert row.n_known == sum(model.words[w] > 0 for w in tokens)
        assert math.isclose(row.score, sum(math.log10(model.chance(a, b)) for a, b in zip(["<s>", *words], tokens)), rel_tol=1e-9)
        base = sum(math.log10((model.words[w] + 0.1) / (model.total + 0.1 * (len(model.words) + 1))) for w in tokens)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.score, r.n_known) for r in score_texts(docs, lambda key: False).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}
    assert score_texts(docs.limit(0), lambda key: True).collect() == []
