"""Every row lands in one shard, and only one text or one repeated row can exceed the limit."""

from civiclink.llm.shards import shard


def test_shards_fit_and_keep_all_rows(spark):
    rows = [(i, "x" * (i % 50)) for i in range(800)] + [(900, "y" * 700), (None, None), (None, "z")] + [(901, "same")] * 200
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'old' as shard", "'other' as cell")
    placed = shard(docs, max_bytes=300).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in placed))) == sorted(map(repr, rows))
    shards = {}
    for r in placed:
        shards.setdefault(r.shard, []).append(r)
    for name, members in shards.items():
        size = sum(len(r.text or "") for r in members)
        assert {(r.shard_bytes, r.shard_rows) for r in members} == {(size, len(members))}
        assert size <= 300 or [r.doc_id for r in members] == [900]
    prefixes = [name for name in shards if "." not in name]
    assert not any(a != b and b.startswith(a) for a in prefixes for b in prefixes)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {(r.shard, r.shard_bytes) for r in shard(docs).collect()} == {("", 1)}
    assert shard(docs.limit(0)).collect() == []
