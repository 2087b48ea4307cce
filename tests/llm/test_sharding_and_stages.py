"""Resharding of stored tables, and the corpus stages on repeated rows and clashing column names. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from gasledger.llm import sharding, stages


def test_copies_of_a_text_share_a_shard(spark):
    rows = [(i, f"copy {i % 40} " * (5 + i % 7 * 9)) for i in range(800)] + [(1000 + i, f"own {i} " * 12) for i in range(1500)]
    got = sharding.reshard(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    text, where, loads = dict(rows), defaultdict(set), Counter()
    for r in got:
        where[text[r.doc_id]].add(r.shard)
        loads[r.shard] += r.size
    assert all(len(shards) == 1 for shards in where.values())
    assert len(loads) == 8 and max(loads.values()) < 1.05 * min(loads.values())


@pytest.mark.parametrize("new", [4, 6, 8])
def test_a_stored_table_keeps_every_row_once(spark, tmp_path, new):
    draw = random.Random(1)
    rows = [(i, f"text {i % 2500} " * draw.randrange(1, 20), "x", min(i % 7, 5)) for i in range(3000)]
    root = str(tmp_path / "table")
    schema = "doc_id long, text string, _block string, shard int"
    spark.createDataFrame(rows, schema).write.partitionBy("shard").parquet(root)
    stored = spark.read.schema(schema).parquet(root).checkpoint()
    assert sharding.rewrite_affected(stored, root, new)
    after = spark.read.schema(schema).parquet(root).checkpoint()
    assert sorted(r[:3] for r in after.collect()) == sorted(r[:3] for r in rows)
    loads = Counter()
    for r in after.collect():
        loads[r.shard] += len(r.text) + 8
    assert set(loads) == set(range(new)) and max(loads.values()) < 1.05 * min(loads.values())
    assert sharding.rewrite_affected(after, root, new) == []


def test_stages_keep_rows_and_columns_whatever_their_names(spark, tmp_path):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    texts = [" ".join(word() for _ in range(60)) for _ in range(30)]
    passage = " ".join(texts[3].split()[10:25])
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(i, t) for i, t in enumerate([*texts, texts[0], None, None, ""])] + [(31, None), (5, texts[5])]
    names = ["_key", "_hash", "_block", "_first", "_copies", "_rows", "_doc", "source"]
    docs = spark.createDataFrame([(*row, *[f"{n}{row[0]}" for n in names[:-1]], "s") for row in rows], ", ".join(["doc_id long", "text string", *[f"{n} string" for n in names]]))
    folder = str(tmp_path)

    def run(stage):
        out = stage(spark, docs, folder)
        found = out.collect()
        assert out.columns[: len(docs.columns)] == docs.columns and all(r["_key"] == f"_key{r.doc_id}" and r["_doc"] == f"_doc{r.doc_id}" for r in found)
        return Counter((r.doc_id, r.text) for r in found)

    assert run(stages.keep_one_of_each_group) == Counter([*enumerate(texts), (31, None), (31, None), (32, None), (33, "")])
    assert run(stages.drop_contaminated) == Counter(row for row in rows if row[0] != 3)
    assert run(stages.assign_shards) == Counter(rows)
    assert sum(len((t or "").split()) * n for (_, t), n in run(stages.mix_sources).items()) == sum(len((t or "").split()) for _, t in rows)
