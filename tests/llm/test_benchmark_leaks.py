"""Planted benchmark passages must be found, with and without replaced words."""

from __future__ import annotations

import random

from screenlab.llm.benchmark_leaks import find_leaks, leaked_documents


def test_planted_passages(spark):
    draw = random.Random(2)
    word = lambda: f"w{draw.randint(0, 3000)}"
    items = {i: [word() for _ in range(draw.randint(12, 60))] for i in range(30)}
    texts, want = {}, set()
    for doc in range(400):
        words = [word() for _ in range(draw.randint(0, 300))]
        if doc % 4 == 0:
            item = draw.randrange(30)
            passage = [w.upper() for w in items[item]]
            for at in range(draw.randint(1, 6), len(passage), 6):
                passage[at] = "changed"
            place = draw.randint(0, len(words))
            words[place:place] = passage
            want.add((doc, item))
        texts[doc] = " ".join(words)
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(900, None, 0), (901, "", 0)],
                                  "doc_id long, text string, item_id int")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(99, None), (98, "too short")],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(frame, table).collect()} == want
    assert find_leaks(frame.limit(0), table).count() == 0
    assert find_leaks(frame, table.limit(0)).count() == 0


def test_whole_items_in_documents_are_found(spark, sf_mid):
    found = {(r.doc_id, r.item_id) for r in leaked_documents(spark, sf_mid).collect()}
    items = spark.read.parquet(f"{sf_mid}/benchmark.parquet").collect()
    squeeze = lambda text: " ".join((text or "").split())
    documents = {r.doc_id: squeeze(r.text) for r in spark.read.parquet(f"{sf_mid}/documents.parquet").collect()}
    whole = {(d, i.item_id) for d, text in documents.items() for i in items if squeeze(i.text) in text}
    assert whole and whole <= found
    assert len({d for d, _ in found}) <= 1.5 * len({d for d, _ in whole})


def test_shared_phrases_short_and_repeated_items(spark):
    """Items with one instruction in common: only their own words give a leak away."""
    draw = random.Random(5)
    words = lambda n: " ".join(f"v{draw.randint(0, 10**6)}" for _ in range(n))
    stem, passage = words(12), words(60)
    items = [(i, f"{stem} {words(20)}") for i in range(2000)] + [(3000 + i, f"{passage} {words(10)}") for i in range(20)]
    items += [(4000, "Name the longest river"), (4002, items[7][1]), (4001, None)]
    texts = [f"{words(40)} {stem} {words(40)}" for _ in range(300)]
    texts += [f"{words(9)} {items[7][1].upper()} {words(9)}", f"{words(50)} {passage} {words(5)}", "now name the LONGEST river please",
              "name the river", f"{words(30)} {items[9][1].split(' ', 12)[-1]}"]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    by_doc = {d: [r.item_id for r in found if r.doc_id == d] for d in {r.doc_id for r in found}}
    assert by_doc.keys() == {300, 301, 302, 304}
    assert by_doc[300] == [7] and by_doc[302] == [4000] and by_doc[304] == [9]
    assert by_doc[301] and set(by_doc[301]) <= set(range(3000, 3020))


def test_a_shared_passage_leads_to_every_item(spark):
    draw = random.Random(8)
    words = lambda n: " ".join(f"v{draw.randint(0, 10**6)}" for _ in range(n))
    passage, stems = words(60), [words(12) for _ in range(12)]
    items = [(i, f"{passage} {words(10)}") for i in range(20)]
    # Items that consist of two shared instructions each and have no words of their own.
    items += [(100 + 12 * i + j, f"{stems[i]} {stems[j]}") for i in range(12) for j in range(12) if i != j]
    texts = [f"{words(50)} {passage} {words(5)}", f"{words(9)} {stems[3]} {stems[7]} {words(9)}"]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.item_id for r in found if r.doc_id == 0} == set(range(20))
    assert 100 + 12 * 3 + 7 in {r.item_id for r in found if r.doc_id == 1}


def test_every_item_behind_a_shared_phrase_is_found(spark):
    """The replaced words hide every seed in the items' own part, so only the phrase leads to them."""
    draw = random.Random(11)
    words = lambda n: [f"v{draw.randint(0, 10**6)}" for _ in range(n)]
    stem, own = words(12), [words(10) for _ in range(40)]
    changed = [["changed" if at in (0, 1, 2, 5) else w for at, w in enumerate(part)] for part in own]
    texts = [" ".join([*words(20), *stem, *part, *words(20)]) for part in changed]
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                       spark.createDataFrame([(i, " ".join([*stem, *part])) for i, part in enumerate(own)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(40)}
