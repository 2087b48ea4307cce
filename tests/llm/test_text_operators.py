"""Text operators against plain Python over made-up rows: NULL, empty, long, repeated and odd texts.

The credentials, insults and web pages here are invented for the tests.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np

from gasledger.llm import decontamination, html_text, licenses, mixing, quality, secrets, sharding, texts, toxicity, urls
from gasledger.llm.flow import transfers
from gasledger.llm.statistics import text_statistics

DRAW = random.Random(11)
WORDS = [DRAW.choice(["", "É", "ü"]) + "".join(DRAW.choices("abcdeft", k=DRAW.randrange(1, 7))) for _ in range(60)]
ITEMS = [(i, " ".join(DRAW.choices(WORDS, k=k))) for i, k in enumerate([25, 10, 3, 1, 14])] + [(9, None), (10, " ;"), (11, "Zz Yy")]


def sample_texts() -> list[str | None]:
    texts: list[str | None] = [None, "", " \n\t ", "...", "one", "ÉCOLE École"]
    for i in range(40):
        words = DRAW.choices(WORDS, k=DRAW.randrange(1, 120))
        if i % 3 == 0:
            at = DRAW.randrange(len(words))
            words[at:at] = (ITEMS[i % 5][1] or "").upper().split()
        texts.append(DRAW.choice([" ", ", ", "\n"]).join(words))
    texts += [f'{t} password: "{k}" {t} token=short secret: token: {k}{k} AKIA{k.upper()} {"0af9" * 5}' for t in ("é", "x", "") for k in ("Abcdefgh12345678",)]
    texts += ["Released Under the MIT, license. cc by nc under the mit license", "Apache License Version 2", " ".join(WORDS) * 40]
    return texts + [texts[8], texts[8]]


TEXTS = sample_texts()
SPECIAL = [(i if i % 17 else None, t, f"s{i % 3}" if i % 7 else None, 1) for i, t in enumerate(TEXTS)]


def documents(spark):
    return spark.createDataFrame(SPECIAL, "doc_id long, text string, source string, size int").repartition(3)


def plain_words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_contamination_agrees_with_sliding_windows(spark):
    docs, found = decontamination.find(documents(spark), spark.createDataFrame(ITEMS, "item_id long, text string"))
    got = Counter((r.doc_id, r.n_words, r.n_hit or 0, tuple(sorted(r.item_ids or ()))) for r in docs.join(found, "_key", "left").collect())
    want = Counter()
    for doc_id, text, *_ in SPECIAL:
        words, hit, items = plain_words(text), set(), set()
        for item, passage in ITEMS:
            p = plain_words(passage)
            n = min(10, len(p))
            for i in range(len(p) - n + 1 if p else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == p[i : i + n]:
                        hit.update(range(at, at + n))
                        items.add(item)
        want[doc_id, len(words), len(hit), tuple(sorted(items))] += 1
    assert got == want


def test_items_with_any_two_words_replaced_are_near_matches(spark):
    item = [f"word{i}" for i in range(10)]
    changed = [[f"other{i}" if i in pair else w for i, w in enumerate(item)] for pair in combinations(range(10), 2)]
    rows = [(i, " ".join(["before", *words, "after"])) for i, words in enumerate(changed)]
    rows.append((99, " ".join(f"other{i}" if i < 3 else w for i, w in enumerate(item))))
    docs, found = decontamination.find(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, r.near_ids) for r in docs.join(found, "_key").collect()}
    assert {i: got.get(i) for i in range(45)} == dict.fromkeys(range(45), (0, [7])) and not (got.get(99) or (0, []))[1]


def test_secret_places_agree_with_finditer(spark):
    got = Counter((r.doc_id, tuple((s.kind, s.start, s.stop) for s in r.spans)) for r in secrets.scan(documents(spark)).collect())
    want = Counter()
    for doc_id, text, *_ in SPECIAL:
        found = [(m.start(), i, rule.kind, m.end()) for i, rule in enumerate(secrets.RULES) for m in re.finditer(rule.pattern, text or "")
                 if len(m[rule.group]) >= rule.shortest]
        want[doc_id, tuple((kind, a, b) for a, _, kind, b in sorted(found))] += 1
    assert got == want and sum(len(k[1]) for k in got) >= 9


def test_trigram_queries_name_what_every_match_has():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [[{"aki", "kia"}]]
    assert secrets.trigram_query("[0-9a-f]+") == []
    assert {"tok", "oke", "ken"} in secrets.trigram_query(secrets.RULES[0].pattern)[0]


def test_license_phrases_agree_with_word_search(spark):
    got = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                  for r in licenses.summarise(*licenses.scan(documents(spark))).collect())
    want = Counter()
    for doc_id, text, *_ in SPECIAL:
        words = plain_words(text)
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for p in [phrase.split()]
                  for i in range(len(words)) if words[i : i + len(p)] == p]
        starts = [i for i, _ in places]
        want[doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))] += 1
    assert got == want


def test_edited_license_passage_is_found(spark):
    text = licenses.PASSAGES["bsd"].replace("with or without modification", "with or without any modification")
    row = licenses.summarise(*licenses.scan(spark.createDataFrame([(1, "intro " + text)], "doc_id long, text string"))).first()
    assert (row.labels, row.base_labels) == ("bsd", "") and 0.7 <= row.score < 1


def test_text_statistics_agree_with_their_definitions():
    for text in [*TEXTS, "a b c a b c", "a a a a", "x\nx\n\n \nx"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        hit = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert text_statistics(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                             len(lines) - len(set(lines)), len(hit))


def test_decision_list_learns_thresholds():
    draw = np.random.default_rng(1)
    x = draw.random((600, 3))
    bad = (x[:, 0] > 0.7) & (x[:, 2] <= 0.5) | (x[:, 1] > 0.9)
    rules = quality.learn(x, bad, ["words", "symbols", "distinct"])
    column = {"words": 0, "symbols": 1, "distinct": 2}
    found = np.zeros(600, dtype=bool)
    for rule in rules:
        found |= np.all([(x[:, column[c.feature]] > c.threshold) == c.above for c in rule], axis=0)
    assert (found == bad).mean() > 0.97
    assert quality.learn(x, np.zeros(600, dtype=bool), ["words", "symbols", "distinct"]) == []


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), ["a", "b", "c", None][min(3, i % 9)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, chunk_rows=50).collect()
    total, by = sum(r.size for r in got), {}
    for r in got:
        by.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.taken
        assert r.taken <= 3 * r.size
    assert len(got) == 900 and abs(sum(t for _, t, _ in by.values()) - total) < 1e-6 * total
    assert all(t <= 3 * s + 1e-6 and abs(taken - t) <= 90 for s, t, taken in by.values())
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in mixing.mix(docs.repartition(5), chunk_rows=50).collect()}
    assert mixing.take(docs, chunk_rows=50).count() == sum(r.copies for r in got)


def test_mix_meets_targets_of_small_and_large_sources_with_long_texts(spark):
    rows = [(i, "w " * (50 + i * 37 % 451), "few" if i % 16 == 0 else "large" if i % 2 else "middle") for i in range(640)]
    docs, missed = spark.createDataFrame(rows, "doc_id long, text string, source string"), []
    for seed in range(3):
        taken = {}
        for r in mixing.mix(docs, chunk_rows=50, seed=seed).collect():
            taken.setdefault((r.source, r.target), []).append(r.taken)
        missed += [abs(sum(n) - target) for (_, target), n in taken.items()]
    assert len(missed) == 9 and max(missed) <= 25, missed


def test_flow_moves_only_what_does_not_fit():
    sizes, room = [50, 10, 0, 40], [25, 25, 25, 25]
    flow = transfers(sizes, room)
    assert sum(n for (a, b), n in flow.items() if a != b) == sum(max(0, s - r) for s, r in zip(sizes, room, strict=True))
    assert [sum(n for (_, b), n in flow.items() if b == j) for j in range(4)] == room


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "same" if i % 3 == 0 else f"text {i} " * (i % 11)) for i in range(1200)] + [(None, None), (5, "same")]
    got = sharding.reshard(spark.createDataFrame(rows, "doc_id long, text string"), 6).collect()
    loads = Counter()
    for r in got:
        loads[r.shard] += r.size
    assert len(got) == 1202 and len(loads) == 6 and max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values())
    for shard in loads:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    assert sharding.reshard(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_page_text_leaves_out_everything_around_the_article():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><header>Site <h2>Name</h2></header>
      <nav><a href=x>Home</a></nav><div class="cookie-notice">We use cookies</div><div class="content with-sidebar">
      <article><h1>Big &amp;amp; News</h1><p>First <b>bold</b>\n  text&nbsp;here.<p>Short.<form><input><button>Go</button></form>
      <ul><li>one<li>two</ul><div class="ad">Buy</div><p>Last &eacute;nd</p><section id="comments"><p>Nice post</p></section></article></div>
      <aside>More</aside><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page) == "Big &amp; News\nFirst bold text here.\nShort.\none\ntwo\nLast énd"
    long = "Sentence of an article without semantic markup, long enough to matter. " * 2
    assert html_text.main_text(f"<div><a href=a>Home</a> <a href=b>News</a></div><p>{long}</p><p>Yes.</p><p>{long}</p>") == "\n".join([long.strip(), "Yes.", long.strip()])
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""


def test_teasers_marked_as_articles_do_not_replace_the_main_text():
    long = "A long sentence of the main text, which stands in a plain element of the page. " * 3
    cards = "".join(f"<article><h3><a href={i}>Title {i}</a></h3><p>Teaser {i}</p></article>" for i in range(4))
    want = "\n".join([long.strip()] * 3)
    for page in (f"<div><p>{long}</p><p>{long}</p><p>{long}</p></div><div>{cards}</div>", f"<div>{cards}</div><div><p>{long}</p><p>{long}</p><p>{long}</p></div>"):
        assert html_text.main_text(page) == want


def test_class_names_that_describe_the_layout_keep_the_main_text():
    long = "A long sentence of the main text, which stands in a plain element of the page. " * 3
    for name in ("content has-sidebar", "no-sidebar", "page with-comments"):
        page = f"""<div class="{name}"><p>{long}</p><div class="cookie-notice">We use cookies</div><p>{long}</p>
            <div class="box related"><article><p>{long[:90]}</p></article></div><div class=comments><p>{long * 9}</p></div></div>"""
        assert html_text.main_text(page) == "\n".join([long.strip()] * 2)
    assert html_text.main_text(f"<div class=search><main><p>{long}</p></main></div>") == long.strip()


def test_url_rules_take_the_longest_fit(spark):
    rows = [(i, u) for i, u in enumerate([None, "", "nothing", "http://A.Example.ORG/es/1?x=/", "https://example.org/en/12#a", "http://x.org/", "http://xcom/fr/",
                                          "http://b.com/fr/2", "ftp://b.com/de/2", "http://b.net/de://c", "http://x.org", "https://q.org/fr/7?a=1&b=2"])]
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(spark.createDataFrame(rows, "id int, url string")).collect()}
    assert got[0][:3] == got[1][:3] == got[2][:3] == ("", "", None)
    assert got[3] == ("a.example.org", "/es/1", "example.org/es/", "block") and got[4] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[5][2:] == ("org/", "allow") and got[6][2] is None and got[7][2:] == ("com/fr/", "allow") and got[8][2:] == ("com/de/", "block")
    assert got[9][:3] == ("b.net", "/de://c", None) and got[10][:3] == ("x.org", "", None) and {v[3] for v in got.values()} <= {"allow", "block"}


def test_insults_are_learned_and_recognised_with_letters_put_between():
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioustrnlm", k=draw.randrange(2, 9))) for _ in range(3000)]
    texts, toxic = [], []
    for i in range(500):
        chosen = draw.choices(words, k=60)
        if i % 4 == 0:
            chosen[7] = draw.choice(["dumbhead", "jerkface", "blockwit"])
        texts.append(" ".join(chosen))
        toxic.append(i % 4 == 0)
    machine = toxicity.learn(texts[:400], np.array(toxic[:400]))
    score = lambda t: machine.score(max(machine.margins(sorted(toxicity.words_in(t))), default=-9.0))
    right = [(score(t) >= 0.5) == label for t, label in zip(texts[400:], toxic[400:], strict=True)]
    assert sum(right) >= 97
    plain = texts[401]
    assert all(score(f"{plain} {w}") >= 0.5 for w in ("dumb-head", "d u m b h e a d", "JERKFACE!", "jerkxface")) and score("") < 0.5
    assert toxicity.learn(["a"], np.array([False])) is None


def test_titles_short_paragraphs_and_short_articles_stay():
    long = "A long sentence of the main text, which stands in a plain element of the page. " * 2
    body = ["Title", "By Ann Other", "1 May", long.strip(), "Mid.", long.strip(), "Short end.", "Bye."]
    inner = f"<h1>Title</h1><div class='byline'><p>By Ann Other</p><p>1 May</p></div><p>{long}</p><p>Mid.</p><p>{long}</p><p>Short end.</p><p>Bye.</p>"
    menu = "<div><a href=a>Home</a> <a href=b>News</a></div>"
    for page in (f"<body>{menu}<div id=content>{inner}</div><div><a href=c>Next</a></div></body>", f"<body>{menu}{inner}<div><a href=c>Next</a></div></body>",
                 f"<table><tr><td>{menu}</td></tr></table><section><div>{inner}</div></section>"):
        assert html_text.main_text(page) == "\n".join(body)
    assert html_text.main_text(f"<article><h1>News</h1><p>Brief.</p></article><div><p>{long}</p><p>{long}</p></div>") == "News\nBrief."
    for attribute in ("data-id='search'", "class='share-price'", "id='related-work'", "title='menu'"):
        assert html_text.main_text(f"<article><p>{long}</p><p {attribute}>Kept.</p></article>") == f"{long.strip()}\nKept."
    for attribute in ("class='share-buttons'", "id=related_posts", "class='x cookie-notice'", "role=search"):
        assert html_text.main_text(f"<article><p>{long}</p><div {attribute}>Gone.</div></article>") == long.strip()


def test_pages_of_many_articles_take_little_time():
    page = "".join(f"<div><article><p>Card {i} of a long list of cards</p></article></div>" for i in range(8000))
    started = time.process_time()
    assert html_text.main_text(page).count("\n") == 7999
    assert time.process_time() - started < 10


def test_samples_hold_the_smallest_hashes(spark):
    rows = spark.range(5000).withColumnRenamed("id", "k").repartition(7)
    hashes = sorted((r.h, r.k) for r in rows.selectExpr("k", "xxhash64(k) as h").collect())
    for most in (400, 5000, 9000):
        assert [r.k for r in texts.sample_by_hash(rows, "k", most).collect()] == [k for _, k in hashes[:most]]
