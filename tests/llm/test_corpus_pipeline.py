"""Every stage of the text pipeline on a made-up corpus with made-up insults, a notice and copies."""

import random
from collections import Counter, defaultdict

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string, n_chars int"
NOTICE = "all rights to the texts of this made up page belong to nobody at all"


def corpus():
    """(doc_id, text, source), the toxic ids, those with the notice, and copy -> original."""
    draw = random.Random(21)
    syllables = ["an", "the", "ou", "re", "in", "st", "ea", "or", "ti", "ly"]
    vocabulary = ["".join(draw.choices(syllables, k=draw.randrange(2, 5))) for _ in range(800)]
    rows, toxic, noticed, copies = [], set(), [], {}
    for doc in range(900):
        text = draw.choices(vocabulary, k=45)
        if doc % 6 == 1:
            toxic.add(doc)
            for insult in ("grumkan", "zovvlere", "grumkti"):
                text[draw.randrange(45)] = insult
        rows.append([doc, " ".join(text), f"site{draw.randrange(15)}"])
    for doc in range(900, 960):  # near copies of ordinary documents, every second one exact
        first = (doc - 900) // 3 * 12
        end = " " + draw.choice(vocabulary) if doc % 2 else ""
        rows.append([doc, rows[first][1] + end, f"site{draw.randrange(15)}"])
        copies[doc] = first
    for row in rows:
        if row[0] % 12 == 3 and row[0] < 900:
            row[1] += "\n" + NOTICE
            noticed.append(row[0])
    return rows, toxic, noticed, copies


def test_each_stage_does_its_work(spark, tmp_path):
    rows, toxic, noticed, copies = corpus()
    folder = str(tmp_path)
    labels = spark.createDataFrame([(d, int(d in toxic)) for d, *_ in rows], "doc_id bigint, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], SCHEMA)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        results.append(docs.collect())
    polite, cut, single, mixed, packed = results

    assert {r.doc_id for r in polite} == {d for d, *_ in rows} - toxic

    before = {d: t for d, t, _ in rows}
    for r in cut:
        stays = r.doc_id == noticed[0] or r.doc_id not in noticed
        assert r.text == (before[r.doc_id] if stays else before[r.doc_id].split("\n")[0])
        assert r.n_chars == len(r.text)
    assert len(cut) == len(polite) and len(noticed) > 50

    assert {r.doc_id for r in single} == {r.doc_id for r in cut} - set(copies)

    known, sizes, taken = {r.doc_id: r for r in single}, defaultdict(int), defaultdict(int)
    for r in single:
        sizes[r.source] += len(r.text.split())
    for r in mixed:
        assert r == known[r.doc_id]
        taken[r.source] += len(r.text.split())
    assert max(Counter(r.doc_id for r in mixed).values()) <= 2
    weights = dict(zip(sorted(sizes), [5, 2, 1] * 5, strict=True))
    targets, rest = {}, 1.5 * sum(sizes.values())
    while True:  # sources whose share is above twice their size leave with that
        open_ = {s: w for s, w in weights.items() if s not in targets}
        share = rest / sum(open_.values())
        full = {s: 2 * sizes[s] for s, w in open_.items() if share * w > 2 * sizes[s]}
        if not full:
            break
        targets |= full
        rest -= sum(full.values())
    targets |= {s: share * w for s, w in open_.items()}
    assert all(abs(taken[s] - targets[s]) <= 45 for s in sizes)

    sequences, pieces = defaultdict(list), Counter(r.doc_id for r in packed)
    assert pieces == Counter(r.doc_id for r in mixed)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 2048 + 1
