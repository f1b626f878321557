"""Filter audit, centroid clustering and language-model scores against brute force."""

import collections
import hashlib
import itertools
import math
import re
import zlib

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import centroids, filter_audit, lm_scoring
from courtside.llm.bilinear import BilinearModel, Scorer, Trainer
from tests.llm.support import prose


def audit_by_hand(docs, labels):
    """Failing filters of every document, then every order step by step."""
    parts, texts = {}, set()
    for doc_id, text, part in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in texts,
        }
        texts.add(text)
        parts.setdefault(part or "", []).append(({f for f in fails if fails[f]}, *labels.get(doc_id, (None, None))))
    rows = {}
    for part, found in parts.items():
        removals = collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = found
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removals[f] += len(gone)
                failing = sum(f in d[0] for d in found)
                only = sum(d[0] == {f} for d in found)
                good, toxic = sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)
                rows[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), only, good, toxic]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return rows


def test_filter_audit_equals_applying_every_order(spark):
    long = prose(1, 300)
    texts = [long, long, None, "", "few words", "AB cd " * 150, "one two " * 120, long + " #", prose(2, 210), long + " é", prose(3, 250), "x | y"]
    docs = [(i, t, ("web", "", None, "books")[i % 4]) for i, t in enumerate(texts)] + [(1 << 40, long, "web"), (1 << 41, prose(4, 220), "new")]
    labels = {0: (1, 0), 1: (1, 1), 2: (0, 1), 5: (None, None), 6: (1, None), 99: (1, 1)}
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("fails", F.lit("kept apart"))
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.filter_interactions(spark, frame, marks).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in rows} == audit_by_hand(docs, labels)
    assert len(rows) == 600 * 4

    twice = filter_audit.filter_interactions(spark, frame.union(frame), marks.filter("false"))
    assert {tuple(r[:5]) for r in twice.collect()} == {tuple(r[:5]) for r in rows}
    assert filter_audit.filter_interactions(spark, frame.filter("false"), marks).count() == 0


def test_merges_gallop_over_lists_of_any_length():
    random = np.random.default_rng(4)
    lists = [np.unique(random.integers(0, 5000, n)) for n in (0, 1, 40, 3000)]
    assert [len(np.concatenate(p)) for p in zip(*filter_audit.stretches(lists, 7))] == [len(x) for x in lists]
    found = filter_audit.merged_sizes(lists, [np.arange(100)])
    sets = [set(x.tolist()) for x in lists]
    for f, before in itertools.product(range(4), range(16)):
        if not before >> f & 1:
            earlier = set().union(*(sets[g] for g in range(4) if before >> g & 1))
            new = sets[f] - earlier
            assert found[f, before].tolist() == [len(new), len(new | earlier), sum(x < 100 for x in new)]


def lloyd(rows, k, rounds):
    """Plain k-means over whole numbers; ties go to the smaller number."""
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest())
    x = np.array([[math.floor(256 * v) for v in vector] for _, vector in rows])
    centres = x[order[:k]]
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centres) ** 2).sum(-1)
        own = distance.argmin(1)
        if turn < rounds:
            centres = np.array([x[own == c].sum(0) // (own == c).sum() if (own == c).any() else centres[c] for c in range(len(centres))])
    return {row[0]: (int(own[i]), int(distance[i].min()), tuple(centres[own[i]])) for i, row in enumerate(rows)}


def test_clusters_equal_plain_rounds(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(9, 6))
    vectors = [(centres[i % 9] + random.normal(size=6) * 0.4).astype(np.float32).tolist() for i in range(300)]
    vectors += [vectors[0], [0.0] * 6, [400_000.0] + [0.0] * 5]
    odd = [None, [], [1.0] * 5, [None] * 6, [math.nan] * 6, [math.inf] * 6, [1e30] * 6]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>").withColumn("cluster", F.lit("x"))
    rows = centroids.cluster_vectors(spark, frame, k=12, rounds=7, dims=6).collect()
    expected = lloyd(list(enumerate(vectors)), 12, 7)
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in rows} == {i: (c, d, digest(x)) for i, (c, d, x) in expected.items()}
    assert {r.inertia for r in rows} == {sum(d for _, d, _ in expected.values())}
    assert all(r.cluster_inertia == sum(d for c, d, _ in expected.values() if c == r.cluster) for r in rows)


def test_clusters_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.1, 0.2]), (2, [0.1, 0.2])], "vec_id long, embedding array<float>")
    rows = centroids.cluster_vectors(spark, frame, k=5, rounds=2, dims=2).collect()
    assert len(rows) == 3 and {r.inertia for r in rows} == {0}
    assert centroids.cluster_vectors(spark, frame.filter("vec_id < 0"), k=5, rounds=2, dims=2).count() == 0


def test_loosened_bounds_spare_comparisons():
    random = np.random.default_rng(8)
    x = np.concatenate([random.integers(-20, 20, (500, 4)) + 1000 * i for i in range(3)])
    history = [np.array([[0] * 4, [1000] * 4, [2000] * 4])]
    state = {"cluster": np.zeros(1500, int), "seen": np.full(1500, -1), "near": np.zeros(1500), "other": np.zeros(1500)}
    state = centroids.assign(x, state, history)
    history += [history[0] + 30, history[0] + 2]
    state = centroids.assign(x, state, history)
    assert (state["cluster"] == np.repeat([0, 1, 2], 500)).all() and (state["seen"] == 0).all()
    state = centroids.assign(x, state, history + [history[0][::-1]])
    assert (state["cluster"] == np.repeat([2, 1, 0], 500)).all()


def test_text_scores(spark):
    texts = [prose(i, 40 + i) for i in range(60)] + [None, "", " \t ", "River RIVER river river", "unseen words only", prose(7, 90_000)]
    frame = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    frame = frame.union(frame.filter("doc_id = 61"))
    learnt = lambda i: i % 5 != 1
    rows = lm_scoring.score_texts(spark, frame, F.col("doc_id") % 5 != 1, frequent=400, own=20, shared=3).collect()
    assert len(rows) == len(texts) + 1
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = collections.Counter(itertools.chain(*(t for i, t in enumerate(tokens) if learnt(i))))
    total = sum(counts.values())
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    assert lm_scoring.score_texts(spark, frame.filter("false"), F.lit(True)).count() == 0
    assert {r.base_score for r in lm_scoring.score_texts(spark, frame.filter("doc_id < 3"), F.lit(False)).collect()} == {0.0}


def test_word_probabilities_add_up_to_one(spark):
    counts = collections.Counter(prose(3, 400).encode().split())
    table = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    known = lm_scoring.build_vocabulary(table, 5, frequent=200, own=10, shared=4)
    within = collections.Counter()
    for word, n in counts.items():
        place = known.places.get(word)
        kind = known.shared_class(word) if place is None else known.classes[place]
        within[kind] += (n + 1) / known.sizes[kind] if kind >= known.own else 1.0
    for kind in range(known.own, known.own + 4):
        within[kind] += 1 / known.sizes[kind]  # all words that never occurred
    assert all(math.isclose(within[kind], 1.0) for kind in range(1, known.own + 4))
    model = BilinearModel.from_frequencies(known.share, 8)
    streams = np.array([[model.start, 3, kind] for kind in range(known.own + 4)], np.int32)
    assert math.isclose(sum(math.exp(model.log_probabilities(s)[0]) for s in streams), 1.0, rel_tol=1e-5)


def test_training_learns_which_class_follows():
    random = np.random.default_rng(9)
    stream = np.cumsum(random.choice([1, 1, 1, 2], 60_000)) % 12  # mostly the next class
    share = np.full(12, 1 / 12)
    model = BilinearModel.from_frequencies(share, 8)
    trainer = Trainer(model, share)
    trainer.learn(stream[:50_000])
    before, after = (m.log_probabilities(stream[50_000:]).mean() for m in (model, trainer.model))
    assert before < -2.4 and after > -1.0  # the best possible is about -0.56


def test_contexts_that_return_are_worked_out_once(monkeypatch):
    random = np.random.default_rng(4)
    model = BilinearModel.from_frequencies(np.full(20, 0.05), 8)
    streams, worked = [random.integers(0, 21, 5000) for _ in range(3)], []
    expected = [model.log_probabilities(s) for s in streams]
    norms = Scorer._norms
    monkeypatch.setattr(Scorer, "_norms", lambda self, hidden: worked.append(len(hidden)) or norms(self, hidden))
    scorer, small = Scorer(model), Scorer(model, slots=7)
    assert all(np.allclose(scorer.log_probabilities(s), e, atol=1e-5) for s, e in zip(streams, expected))
    assert sum(worked) <= 21 * 21
    assert all(np.allclose(small.log_probabilities(s), e, atol=1e-5) for s, e in zip(streams, expected))
