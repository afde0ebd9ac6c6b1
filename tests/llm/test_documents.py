"""Document operators against brute-force versions on small made-up corpora with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docketlens.llm.components import connected_components
from docketlens.llm.language_model import EVEN_SHARE, cross_entropy_difference
from docketlens.llm.lines import remove_repeated_lines
from docketlens.llm.membership import split_by_membership
from docketlens.llm.near_duplicates import near_duplicates
from docketlens.llm.passages import remove_repeated_passages
from docketlens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from docketlens.llm.words import Words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns whose names the operators also use inside.
SHAPE = "doc_id long, text string, chunk string, n_removed string, other int"


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: copies, near copies, shared passages, blank, short, long and missing ones, and a repeated row."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["é", "ÀB", "x y"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice("      \n\t") for _ in range(n))

    shared, texts = [text(60) for _ in range(3)], [None, "", " \n\t ", "one", "One  two", "one two", "a b\nc d\ne f\ng h", "a b\nc d\ne f\nnew"]
    texts += [text(rng.randint(5, 200)) for _ in range(60)]
    texts += [text(20) + rng.choice(shared) + text(20) for _ in range(20)]
    for base in texts[8:28]:
        near = base.split(" ")
        near[len(near) // 2] = "changed"
        texts += [base, " ".join(near)]
    texts += ["again " * 300, "long " + text(20_000)]
    rng.shuffle(texts)
    rows = [(i * 3, t, "c", "r", i) for i, t in enumerate(texts)]
    return [*rows, rows[10]]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SHAPE).repartition(3)


def _later(items, size):
    """Positions covered by a window that stands earlier, for items as (doc_id, list) in order."""
    seen, out = set(), {}
    for doc_id, parts in items:
        covered = set()
        for at in range(len(parts) - size + 1):
            window = tuple(parts[at:at + size])
            if window in seen:
                covered.update(range(at, at + size))
            seen.add(window)
        out[doc_id] = covered
    return out


def test_repeated_passages(docs, corpus):
    texts = dict(r[:2] for r in corpus)
    gone = _later([(i, WORD.findall(t or "")) for i, t in sorted(texts.items())], 20)
    rows = remove_repeated_passages(docs).collect()
    assert len(rows) == len(corpus) and sum(map(len, gone.values())) > 1000
    for r in rows:
        # The repeated row shares its chunk and doc_id with its twin, whose windows come first.
        if r.doc_id != corpus[-1][0]:
            words = WORD.findall(texts[r.doc_id] or "")
            assert (r.n_words, r.n_removed) == (len(words), len(gone[r.doc_id]))
            assert WORD.findall(r.text or "") == [w for i, w in enumerate(words) if i not in gone[r.doc_id]]
            assert (r.text is None) == (texts[r.doc_id] is None) and r.chunk == "c"


def test_repeated_lines(docs, corpus):
    texts = dict(r[:2] for r in corpus)
    lines = {i: [] if t is None else t.split("\n") for i, t in texts.items()}
    gone = _later(sorted(lines.items()), 3)
    for r in remove_repeated_lines(docs).collect():
        assert (r.n_lines, r.n_removed) == (len(lines[r.doc_id]), len(gone[r.doc_id]))
        kept = "\n".join(x for i, x in enumerate(lines[r.doc_id]) if i not in gone[r.doc_id])
        assert (r.text or "") == kept


def test_near_duplicates(docs, corpus):
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, t, *_ in corpus:
        words = WORD.findall((t or "").translate(lower))
        sets[i] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(corpus)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_separately_edited_copies_of_one_source(spark):
    # Each invented copy overlaps the source by more than four fifths, most other copies by less.
    rng, source = random.Random(3), [f"w{i}" for i in range(100)]
    texts = [source]
    for i in range(300):
        copy = list(source)
        for at in rng.sample(range(4, 95, 5), 2):
            copy[at] = f"new{i}at{at}"
        texts.append(copy)
    rows = near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), shingle=4).collect()
    assert len(rows) == 301 and {r.component_id for r in rows} == {0}


def test_cross_entropy_difference(docs, corpus):
    target = docs.where("other % 2 = 0").select("doc_id")
    rows = {r.doc_id: r for r in cross_entropy_difference(docs.dropDuplicates(["doc_id"]), target).collect()}
    lower = {i: [w.lower() for w in WORD.findall(t or "")] for i, t, *_ in corpus if "À" not in (t or "")}
    words = {i: [w for w in WORD.findall((t or "").replace("ÀB", "Àb"))] for i, t, *_ in corpus}
    words = {i: [w.lower() if w.isascii() else w for w in ws] for i, ws in words.items()}
    assert lower.keys() <= words.keys()
    single, double = {}, {}
    for name, chosen in (("target", lambda i: i // 3 % 2 == 0), ("all", lambda i: True)):
        single[name] = Counter(w for i, ws in words.items() if chosen(i) for w in ws)
        double[name] = Counter(p for i, ws in words.items() if chosen(i) for p in zip(ws, ws[1:]))
    for i, ws in words.items():
        if not ws:
            assert rows[i].difference is None
            continue
        losses = []
        for name, own in (("target", i // 3 % 2 == 0), ("all", True)):
            ones, twos = (Counter(ws), Counter(zip(ws, ws[1:]))) if own else (Counter(), Counter())
            total = sum(single[name].values()) - sum(ones.values())
            base = [(single[name][w] - ones[w] + EVEN_SHARE) / (total + 1) for w in ws]
            chance = base[:1] + [(double[name][p] - twos[p] + b) / (single[name][p[0]] - ones[p[0]] + 1) for p, b in zip(zip(ws, ws[1:]), base[1:])]
            losses.append(-sum(map(math.log, chance)) / len(ws))
        assert rows[i].difference == pytest.approx(losses[0] - losses[1], abs=1e-6)


def test_words_with_similar_hashes_are_counted_apart(spark):
    # Of so many invented words, some two agree in the first 24 bits of their hashes.
    seen, words = {}, [f"word{i}" for i in range(40_000)]
    for word, key in zip(words, (Words(pa.array(words), lower=True).hash >> 40).tolist()):
        if key in seen:
            break
        seen[key] = word
    docs = spark.createDataFrame([(0, seen[key]), (1, word), (2, word)], "doc_id long, text string")
    rows = {r.doc_id: r for r in cross_entropy_difference(docs, docs.where("doc_id > 0")).collect()}
    assert seen[key] != word and rows[0].target_loss == pytest.approx(-math.log(EVEN_SHARE / 3))


def test_toxicity_learns_and_folds(spark):
    # Invented words stand in for insults; labels follow them.
    rng = random.Random(2)
    plain = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = []
    for i in range(600):
        words = [rng.choice(plain) for _ in range(30)]
        if toxic := i % 5 == 0:
            for _ in range(3):
                words[rng.randrange(30)] = rng.choice(["grubblex", "grubblexen", "snorkwit"])
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(df, df)
    assert set(model.weights) == {"grub", "snor"}
    texts = ["plain wordaa wordba", "you gru8blex", "you GRUВBLEX wordaa", "sn0rkwit", "asnorkwit", None, ""]
    scores = [r.toxicity for r in score_toxicity(spark.createDataFrame(list(enumerate(texts)), "toxicity long, text string"), model).collect()]
    assert [s >= 0.7 for s in scores] == [False, False, True, True, False, False, False]
    assert not ToxicityModel({"tras": 5.0}).measures(["the trash can"])[0].any()
    assert ToxicityModel({"tras": 5.0}).measures(["the trash can, trash"])[0].all()


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 300)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {v for k, v in got.items() if 100 <= k <= 160} == {100} and {v for k, v in got.items() if k >= 200} == {5}


def test_empty_tables(docs):
    none = docs.limit(0)
    assert not remove_repeated_passages(none).count() and not remove_repeated_lines(none).count()
    assert not near_duplicates(none).count() and not cross_entropy_difference(none, docs).count()
    assert train_toxicity(none, none.withColumn("toxic", F.lit(1))).weights == {}


def test_split_by_membership(spark):
    rows = spark.range(50_000).selectExpr("nullif(id, 7) as id", "id as _row", "id % 2 as _place")
    others = spark.range(0, 50_000, 500).selectExpr("nullif(id, 500) as id")
    some, rest = split_by_membership(rows, others, ["id"])
    assert some.columns == rest.columns == rows.columns
    inside = {r.id for r in some.collect()}
    assert {r.id for r in others.collect()} <= inside and len(inside) < 7_000
    assert sorted(r._row for r in some.union(rest).collect()) == list(range(50_000))
    some, rest = split_by_membership(rows, others.limit(0), ["id"])
    assert some.isEmpty() and rest.count() == 50_000
