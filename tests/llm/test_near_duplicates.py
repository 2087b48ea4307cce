"""Near duplicates against comparing every pair of sets, on made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from gasledger.llm import near_duplicates
from gasledger.llm.components import components


def word_sets(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def labels(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@pytest.mark.parametrize("in_task", [0, 100, 1_000_000])
def test_components_agree_with_plain_propagation(spark, in_task):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(draw.randrange(100, 400), draw.randrange(100, 400)) for _ in range(150)]
    links += [(500, n) for n in range(501, 540)] + [(7, 7)]
    nodes = {n for a, b in links for n in (a, b) if a != b}
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), in_task).collect()))
    assert got == labels(nodes, links)


def test_groups_agree_with_all_pairs_on_copies_edits_and_odd_rows(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(25):
        base = draw.choices(words, k=draw.randrange(6, 200))
        texts.append(" ".join(base))
        for _ in range(draw.randrange(4)):
            copy = [draw.choice(words) if draw.random() < 0.02 else w for w in base]
            texts.append("  ".join(copy).upper() if draw.random() < 0.3 else " ".join(copy))
    core = draw.choices(words, k=150)  # more near copies than a node compares at once
    texts += [" ".join(draw.choice(words) if draw.random() < 0.01 else w for w in core) for _ in range(90)]
    texts += [None, "", " \n\t", "one two", "ONE two", "one  two three", " ".join(words) * 3]
    rows = [(i * 3 % 997, text, "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates.find(spark.createDataFrame(rows, "doc_id long, text string, sketch string")).collect()}
    sets = {i: word_sets(t) for i, t, _ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = labels(sets, links)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i for i, r in got.items() if r.kept} == set(want.values())


def test_few_links_are_found_in_a_large_family_of_one_template(spark):
    draw = random.Random(8)
    word = lambda: f"w{draw.randrange(10**9)}"
    template = [word() for _ in range(172)]
    # Two members share 168 of 232 shingles, 72 %; those of a pair also share a part of their own words.
    ends = [[word() for _ in range(32)] for _ in range(2500)]
    for i in range(0, 80, 2):
        ends[i + 1][:6] = ends[i][:6]
    rows = [(i, " ".join(template + end)) for i, end in enumerate(ends)]
    got = {r.doc_id: r.component_id for r in near_duplicates.find(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - i % 2 if i < 80 else i for i in range(2500)}


def test_empty_table_gives_no_rows(spark):
    assert near_duplicates.find(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_each_branching_of_large_nodes_is_computed_once(spark, monkeypatch):
    """Sketches made up for the test: two tokens to choose from at each position, so nodes halve."""
    draw, plans, materialise = random.Random(9), [], near_duplicates.materialise
    rows = [(i, b"".join(draw.randrange(2).to_bytes(4, "little") for _ in range(near_duplicates.TOKENS)), i) for i in range(400)]

    def watched(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialise(df)

    monkeypatch.setattr(near_duplicates, "materialise", watched)
    near_duplicates.paths(spark.createDataFrame(rows, "class long, tokens binary, group long"))
    branchings = [sum("Generate" in line and "_free" in line for line in plan.splitlines()) for plan in plans]
    assert max(branchings) == 1
