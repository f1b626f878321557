"""Near and exact duplicates of documents, passages, lines and vectors against brute force."""

import inspect
import math

import numpy as np
import xxhash
from pyspark.sql import functions as F

from courtside.llm import embeddings, linededup, repeats, simhash
from tests.llm.support import documents, prose

LONG = prose(5, 4000)


def components(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    changed = LONG.replace(LONG.split()[7], "other", 1)
    texts = [None, "", "  ", "two words", LONG, changed, LONG.upper(), prose(1, 60), prose(2, 60), prose(1, 60) + " end", "É é"]
    rows = {r.doc_id: r for r in simhash.near_duplicates(spark, documents(spark, texts)).collect()}
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % (1 << 64) for i, r in rows.items()} == prints
    expected = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert expected[5] == expected[6] == 4 and expected[2] == 0


def test_fingerprints_do_not_pass_through_the_driver(spark, capsys):
    simhash.near_duplicates(spark, documents(spark, [LONG, LONG, "two words"])).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_documents_without_an_id_stay(spark):
    named = documents(spark, [LONG, LONG, "two words"])
    nameless = spark.createDataFrame([(None, LONG, "en", "data", 9), (None, "alone here", "en", "data", 9)], named.schema)
    docs = named.union(nameless)
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()]
    assert sorted(found, key=str) == [(0, 0), (1, 0), (2, 2), (None, 0), (None, None)]
    kept = simhash.without_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.filter("doc_id is not null").collect()) == [(0, LONG), (2, "two words")]
    assert kept.filter("doc_id is null").count() == 2


def test_every_close_pair_shares_an_anchor():
    random = np.random.default_rng(1)
    one = random.integers(-(1 << 63), 1 << 63, 300)
    for bits in (1, 2, 3, 4, 7):
        flips = [sum(1 << int(b) for b in random.choice(64, bits, replace=False)) for _ in one]
        two = (one.astype(np.uint64) ^ np.array(flips, np.uint64)).astype(np.int64)
        (a, nearest), (b, _) = simhash.anchors(one, bits), simhash.anchors(two, bits)
        for i in range(len(one)):
            assert set(a[i][nearest[i]]) & (set(b[i]) - {-1})


def test_no_documents(spark):
    empty = documents(spark, ["x"]).filter("doc_id < 0")
    assert simhash.near_duplicates(spark, empty).count() == 0
    assert repeats.without_repeats(spark, empty).count() == 0
    assert linededup.without_repeated_lines(spark, empty).count() == 0


def test_repeated_bytes_equal_brute_force(spark):
    passage = "ä passage that stands in more than one document, word for word. "
    texts = [passage, None, "", "short", "before " + passage + "after", passage[:30] + passage[:55], "a" * 300, "b" + "a" * 120]
    texts += [LONG[:3000], LONG[1000:1400] + passage + LONG[:60], "x\0" * 60, "y" + "x\0" * 40]
    texts += [texts[4], "short", texts[8], "end of " + texts[4]]
    rows = {r.doc_id: r for r in repeats.without_repeats(spark, documents(spark, texts)).collect()}
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "2")  # phrases of one trigger then reach a task in many batches
    assert {r.doc_id: r for r in repeats.without_repeats(spark, documents(spark, texts)).collect()} == rows
    spark.conf.set(batch, before)
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        strings = [data[p : p + 50] for p in range(len(data) - 49)]
        for p, string in enumerate(strings):
            if string in seen:
                gone[p : p + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        runs = sum(1 for run in bytes(gone).split(b"\0") if run)
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (len(data), sum(gone), runs, kept)


def test_long_repetitive_texts_give_few_phrases():
    for text, most in ((b"a" * 20_000, 5), (b"ab" * 10_000, 5), (LONG.encode() * 40, len(LONG) * 40 / 8)):
        trigger, first, count = repeats.parse(text, 50)
        assert len(trigger) <= most and first[0] == 0 and sum(count) == len(text) - 49
        assert (first[1:] == (first + count)[:-1]).all() and count.max() <= repeats.PHRASE_STRINGS


def line_set(line):
    words = line.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_repeated_lines_equal_brute_force(spark):
    base = prose(3, 70).split()
    near = " ".join(base[:30] + ["changed"] + base[31:])
    far = " ".join(w if i % 6 else "changed" for i, w in enumerate(base))
    texts = ["\n".join([" ".join(base), "", "one two"]), near + "\nown line of this text", None, "", far + "\none two\none two"]
    texts += [prose(3, 71) + "\n  ", prose(9, 12) + "\n" + prose(9, 12), LONG + "\n" + LONG]
    docs = documents(spark, texts)
    removed = {r.doc_id: r.removed for r in linededup.repeated_lines(spark, docs).collect()}
    before, expected = [], {}
    for i, text in enumerate(texts):
        for no, line in enumerate((text or "").split("\n")):
            own = line_set(line)
            if own and any(len(own & other) / len(own | other) >= 0.8 for other in before):
                expected.setdefault(i, []).append(no)
            before.append(own)
    assert removed == expected and 0 in expected[1] and 4 in expected
    clashing = docs.withColumns({"removed": F.lit("own"), "_removed": F.lit(1), "id": F.lit(2)})
    cleaned = linededup.without_repeated_lines(spark, clashing)
    assert cleaned.schema == clashing.schema
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert kept[1] == "own line of this text" and kept[2] is None and kept[3] == "" and kept[0] == texts[0]


def test_a_large_group_of_similar_lines_equals_brute_force(spark):
    # Copies of one line with two to seven changed words: some match an earlier one, some none.
    random = np.random.default_rng(11)
    base, texts = prose(21, 300).split(), []
    for _ in range(150):
        words = list(base)
        for at in random.integers(0, 300, random.integers(2, 8)):
            words[at] = "w" + str(random.integers(1000))
        texts.append(" ".join(words))
    sets = [line_set(t) for t in texts]
    near = lambda a, b: len(a & b) / len(a | b) >= 0.8
    expected = {i for i, own in enumerate(sets) if any(near(own, other) for other in sets[:i])}
    removed = {r.doc_id for r in linededup.repeated_lines(spark, documents(spark, texts)).collect()}
    assert removed == expected and 0 < len(expected) < 149


def test_work_on_similar_lines_grows_with_their_number(spark, monkeypatch):
    # 300 copies of one line, each with one word changed: all match the first, and all match each other.
    stored, staged = {}, linededup.staged

    def counted(spark, df, name):
        table = staged(spark, df, name)
        stored[name] = table.count()
        return table

    monkeypatch.setattr(linededup, "staged", counted)
    base = prose(21, 200).split()
    texts = [" ".join(base[:at] + [f"w{i}"] + base[at + 1 :]) for i in range(300) for at in [i * 7 % 200]]
    removed = linededup.repeated_lines(spark, documents(spark, texts)).collect()
    assert {r.doc_id for r in removed} == set(range(1, 300))
    assert stored and max(stored.values()) <= 5 * len(texts)


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.normal(size=(40, 16))
    vectors = [(c + random.normal(size=16) * s).tolist() for c in centres for s in (0, 0.1, 0.2, 0.3)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], [0.0] * 16, None, [], [None] * 16, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark, frame, block_rows=16).collect()}
    usable = {i: np.array(v, np.float32).astype(float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    linked = lambda a, b: a in usable and b in usable and cosine(usable[a], usable[b]) >= 0.95
    ids = range(len(vectors))
    assert {i: r.n_links for i, r in rows.items()} == {i: sum(linked(i, j) for j in ids if i != j) for i in ids}
    assert {i: r.component_id for i, r in rows.items()} == components(ids, linked)
    assert all(r.kept == (r.component_id == i) for i, r in rows.items())


def test_a_cell_of_some_thousand_vectors_is_sent_once(spark, monkeypatch):
    large = []
    monkeypatch.setattr(embeddings, "staged", lambda spark, df, name: large.append(df.count()) or df)
    vectors = spark.range(3000).select("id", F.array(F.lit(1.0), F.col("id") / 1e9).cast("array<float>").alias("embedding"))
    options = {name: p.default for name, p in inspect.signature(embeddings.near_duplicate_vectors).parameters.items()}
    settings = ["threshold", "tables", "neighbours", "scale", "block_rows"]
    embeddings.embedding_links(spark, vectors, *(options[name] for name in settings))
    assert large == [0]


def test_blank_lines_stay_and_long_repetitive_lines_match(spark):
    long = "to and fro " * 20_000
    docs = spark.createDataFrame([(1, f"\t\n{long}\nred"), (2, f"\t\n{long} once\n\tred\r")], "doc_id long, text string")
    removed = linededup.repeated_lines(spark, docs).collect()
    # The second long line has one shingle more than the 3 of the first: not similar enough.
    assert [(r.doc_id, r.removed) for r in removed] == [(2, [2])]
