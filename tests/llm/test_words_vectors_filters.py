"""Spelling variants, nearest vectors and the filter audit against plain Python, on made-up rows."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from souk.llm import filter_audit, neighbours, spelling


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants(words, ratio):
    """What group_variants returns, by comparing all words."""
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_the_comparison_of_all_words(spark):
    rng, words = random.Random(4), [None, "", "short", "x" * 7, "x" * 7]
    words += ["variant"] * 100 + ["variants"] * 20 + ["variantss"] * 3  # a form that has a form itself
    for size in [7, 7, 8, 9, 11, 12, 13, 14, 23, 24, 25, 26, 40, 300]:
        for _ in range(3):
            word = "".join(rng.choices("abé", k=size))
            words += [word] * rng.choice([2, 5, 60])
            for _ in range(6):
                at = rng.randrange(size + 1)
                changed = rng.choice([word[:at] + rng.choice("abéz") + word[at:], word[:at] + word[at + 1:], word[:at] + "b" + word[at + 1:]])
                words += [changed] * rng.choice([1, 2, 3])
                words += [changed[1:]] * 2
    found = spelling.group_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), ratio=4).collect()
    expected = variants(words, 4)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert any(root != form for _, form, root, *_ in expected if form)  # forms that lead on to others
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "It's ÉTÉ-time, naïve Ω12x"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.text_words(docs).collect()] == ["it", "s", "ÉtÉ", "time", "naïve", "x"]


def vectors(count, size, seed=2):
    """Made-up vectors around a few centres, with copies, multiples and ones that cannot be compared."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, size))
    found = [(int(i), (centres[i % 20] + 0.7 * rng.normal(size=size)).astype(np.float32).tolist(), 0, "x") for i in range(count)]
    for i in range(0, count, 3):
        found[i] = (i, found[0][1], 0, "x")  # a third of all vectors are the same
    odd = [None, [], [0.0] * size, [None] * size, [float("nan")] * size, [float("inf")] * size, [1.0]]
    return found + [(count + i, v, 0, "x") for i, v in enumerate(odd)] + [found[1]]


def exact_neighbours(rows, queries, k):
    usable = {i: np.array(v, float) for i, v, *_ in rows if v and len(v) > 1 and None not in v and np.isfinite(v).all() and any(v)}
    names, matrix = sorted(usable), np.array([usable[i] for i in sorted(usable)])
    found = {}
    for q in queries & usable.keys():
        scores = matrix @ usable[q] / (np.linalg.norm(matrix, axis=1) * np.linalg.norm(usable[q]))
        found[q] = sorted(((-round(s, 12), i) for s, i in zip(scores, names) if i != q))[:k]
    return found


@pytest.mark.parametrize("count,least", [(4, 1), (300, 1), (6000, .9)])
def test_nearest_vectors(spark, count, least):
    rows = vectors(count, 16)
    queries = {i for i, *_ in rows if i % 20 == 0 or i >= count}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int, digest string")
    found, expected = {}, exact_neighbours(rows, queries, 5)
    for q, rank, vec_id, score in sorted(map(tuple, neighbours.nearest(table.where(table.vec_id.isin(*queries)), table, 5).collect())):
        found.setdefault(q, []).append((-round(score, 12), vec_id))
        assert rank == len(found[q])
    assert found.keys() == expected.keys() and all(len(found[q]) == len(expected[q]) and found[q] == sorted(found[q]) for q in found)
    hits = sum(len(set(found[q]) & set(expected[q])) for q in found)
    assert hits >= least * sum(map(len, expected.values()))


def test_no_vectors_give_no_neighbours(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, none).count() == 0


def test_filter_audit_equals_filtering_in_every_order(spark):
    rng, rows = random.Random(1), []
    for i in range(120):
        words = [rng.choice(["Word", "WORD", "word", "w%d", "ab#"][:rng.choice([3, 4, 5])]) + rng.choice("abcdefghijklmnopq")
                 for _ in range(rng.choice([3, 49, 50, 60, 90]))]
        text = rng.choice([None, "", " \t", "one text", "one text", " ".join(words), "  ".join(words) + "\n"])
        rows.append((i, text, rng.choice(["a", None, ""]), "x"))
    marks = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)] + [(999, 1, 1)]
    good, toxic = ({m[0] for m in marks if m[k] == 1} for k in (1, 2))
    seen, fails = set(), {}
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {f for f, fail in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text), text in seen)) if fail}
        seen.add(text)
    expected = set()
    for part in {r[2] or "" for r in rows}:
        docs, removed, steps = [r[0] for r in rows if (r[2] or "") == part], Counter(), []
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in fails[d]]
                left = [d for d in left if f not in fails[d]]
                removed[f] += len(gone)
                steps.append((f, (part, "".join(order), step, len(left), len(gone), sum(f in fails[d] for d in docs) - len(gone),
                                  sum(fails[d] == {f} for d in docs), len(good & set(gone)), len(toxic & set(gone)))))
        expected |= {(*row, removed[f]) for f, row in steps}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, A string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(docs, labels).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
