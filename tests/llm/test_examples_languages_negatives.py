"""Fill-in-the-middle examples, language spans and hard negatives against brute force, on small made-up
rows with nulls, empty texts, ties, repeated rows and extra columns."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicpulse.llm import fill_in_middle as fim
from civicpulse.llm import hard_negatives as mining
from civicpulse.llm import language_id
from civicpulse.llm.hard_negatives import hard_negatives
from civicpulse.llm.top_k import top_k

ODD = ["", None, " ", "a", "Ab1é😀 don't", "x" * 5000, "1" * 700, "has <S> inside", "<P", "a<", "<S>"]


def _cut(doc_id, text):
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if d % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_brute_force_and_restore_the_text(spark):
    r = random.Random(3)
    texts = ODD + ["".join(r.choices(["word ", "Ab", "é", "\n", "<", "9", "longerword"], k=r.randrange(400)))
                   for _ in range(120)]
    rows = [(i, t, "taken") for i, t in enumerate(texts)] + [(4, texts[4], "taken")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fim.fill_in_middle(docs).withColumn("back", fim.restored()).collect()
    assert len(found) == len(rows) and {f.form for f in found} == {"plain", "psm", "spm"}
    for f in found:
        text = texts[f.doc_id] or ""
        assert (f.n, f.form, f.prefix_chars, f.middle_chars, f.output) == _cut(f.doc_id, text)
        assert f.back == text


@pytest.mark.parametrize("steps", [[1], [1, 30], [1, 1, 1, 5000], [300, 1], range(1, 200)])
def test_rank_index_is_exact_with_small_residuals(steps):
    r = random.Random(4)
    offsets = np.cumsum([0, *r.choices(list(steps), k=3000)]).astype(np.int32)
    index = fim.fit_rank_index(offsets)
    assert [index.offset(rank) for rank in range(len(offsets))] == offsets.tolist()
    assert index.residuals.dtype == np.int8


def test_boundaries_do_not_depend_on_stretches(monkeypatch):
    text = "ab cd1é" * 40 + "z" * 30
    whole = fim.token_boundaries(text)
    monkeypatch.setattr(fim, "_STRETCH", 7)
    assert fim.token_boundaries(text).tolist() == whole.tolist()


def test_paths_equal_the_best_of_all_labellings():
    r = np.random.default_rng(5)
    lengths = [0, 1, 5, 3, 0, 6]
    starts, scores = np.cumsum([0, *lengths]), r.integers(-9, 0, (sum(lengths), 3)).astype(float)
    path = language_id.best_paths(scores, starts, penalty=2.5)

    def worth(labels, at):
        return (sum(scores[at + i, label] for i, label in enumerate(labels))
                - 2.5 * sum(a != b for a, b in zip(labels, labels[1:])))

    for at, n in zip(starts, lengths):
        best = max(worth(p, at) for p in itertools.product(range(3), repeat=n))
        assert worth(path[at:at + n], at) == pytest.approx(best)


# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": ["tion", "the", "ing", "er"], "bb": ["ción", "ñe", "los", "mi"], "cc": ["що", "ви", "ло"]}


def _say(r, lang, words):
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randrange(1, 4))) for _ in range(words))


def _model(spark, r):
    rows = [(i, _say(r, lang, 30), lang) for i, lang in enumerate(["aa", "aa", "bb", "cc"] * 20)]
    rows += [(900, None, "aa"), (901, "the", None), (902, "123", "dd")]
    return language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_of_unseen_and_mixed_texts(spark):
    r = random.Random(6)
    model = _model(spark, r)
    assert set(model.languages) == {"aa", "bb", "cc"}
    unseen = [(_say(r, lang, r.randrange(3, 40)), lang) for lang in SYLLABLES for _ in range(60)]
    parts = [_say(r, "aa", 30), _say(r, "bb", 12), _say(r, "cc", 9)]
    odd = [("", "und"), (None, "und"), ("12 -- 3́", "und"), (", ".join(parts), "aa")]
    docs = spark.createDataFrame([(i, t, "taken") for i, (t, _) in enumerate(unseen + odd)],
                                 "doc_id long, text string, score string")
    found = language_id.identify_languages(docs, model).orderBy("doc_id").collect()
    right = [f.lang_pred == lang for f, (_, lang) in zip(found, unseen + odd)]
    assert np.mean(right[:len(unseen)]) >= 0.98 and all(right[len(unseen):])
    assert all(0 <= f.score <= 1 for f in found)
    spans = [(s.lang, s.start, s.end) for s in found[-1].spans]
    at = np.cumsum([0, *(len(p) + 2 for p in parts)])
    assert spans == [(lang, a, a + len(p)) for lang, a, p in zip(SYLLABLES, at, parts)]


def test_languages_without_a_model_or_rows(spark):
    docs = spark.createDataFrame([(1, "the", None)], "doc_id long, text string, lang string")
    assert language_id.fit_languages(docs) is None
    assert language_id.identify_languages(docs, None).first().lang_pred == "und"
    model = _model(spark, random.Random(7))
    assert language_id.identify_languages(docs.where("false"), model).count() == 0
    assert fim.fill_in_middle(docs.where("false")).count() == 0


def _brute(rows, least=80):
    rows = [(i, l, np.array(v, object)) for i, l, v, _ in rows if None not in (i, l) and v is not None]
    want = set()
    for a, label, x in rows:
        if a % 10:
            continue
        scored = sorted((-int((x * y).sum()), i, other) for i, other, y in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and least * -p <= 100 * -s[0] <= 100 * -p][:5]
            want |= {(a, i, k, n[1], -p, -n[0]) for k, n in enumerate(near, 1)}
    return want


@pytest.mark.parametrize("spread,part", [(3, 8192), (40, 8192), (3, 64)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread, part):
    from civicpulse.llm import hard_negatives as module
    monkeypatch.setattr(module, "_PART", part)
    monkeypatch.setattr(module, "_DEPTH", 4)
    r = random.Random(spread)
    rows = [(i, r.randrange(3), [float(r.randrange(-spread, spread)) for _ in range(4)], 1) for i in range(300)]
    rows += [(310, 1, None, 1), (320, None, [1.0] * 4, 1), (330, 2, [0.0] * 4, 1)]
    df = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>, rank int")
    found = hard_negatives(df, F.expr("vec_id % 10 = 0")).collect()
    assert {tuple(f) for f in found} == _brute(rows) and len(found) == len(_brute(rows))


def test_sorted_lists_stop_early():
    from civicpulse.llm.hard_negatives import SortedLists, _search
    vectors = np.zeros((4000, 2))
    vectors[:, 0] = np.arange(4000)
    visited = []

    class Counting(SortedLists):
        def visit(self, anchor):
            for step in super().visit(anchor):
                visited.append(len(step[0]))
                yield step

    (ids, scores), = _search(Counting(vectors), np.arange(4000), np.ones(4000, bool), np.array([2.0, 0.0]),
                             [(0, 10 ** 9)], 5)
    assert ids.tolist() == [3999, 3998, 3997, 3996, 3995] and sum(visited) < 200


def test_hard_negatives_of_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives(df, F.expr("vec_id % 10 = 0")).count() == 0


def test_vectors_are_never_broadcast(spark):
    rows = spark.range(40).selectExpr("id as vec_id", "id % 2 as label", "array(double(id), 1D) as vector")
    parts = mining._gathered(rows, ["vec_id", "label", "vector"], 2, ["ids", "labels", "vectors"])
    asked = mining._answers(parts, rows, 2, "anchor_id long", lambda *_: iter(()))
    for found in (asked, top_k(rows, rows, 2)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
