"""Repetition inside and across documents, against brute force."""

import random
from collections import Counter
from hashlib import sha256

import pytest

from learnlytics.llm import periodic_runs, repeated_passages


def runs_by_brute_force(words, least=24):
    """Try every period at every place."""
    size, found = len(words), {}
    for period in range(1, size // 3 + 1):
        at = 0
        while at + period < size:
            end = at
            while end + period < size and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least, 3 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(draw):
    """Made-up words: a few cycles, cut anywhere, with other words between."""
    words = []
    for _ in range(draw.randrange(1, 6)):
        kinds = draw.choice([1, 2, 3, 50])
        cycle = [f"w{draw.randrange(kinds)}" for _ in range(draw.randrange(1, draw.choice([3, 12, 40])))]
        words += (cycle * draw.randrange(1, 8))[: draw.randrange(1, 200)]
        words += [f"w{draw.randrange(4)}" for _ in range(draw.randrange(5))]
    return words


@pytest.mark.parametrize("least", [1, 3, 6, 12, 24])
def test_runs_equal_brute_force_however_the_text_arrives(least):
    draw = random.Random(least)
    for _ in range(150):
        words, at = repetitive(draw), 0
        catchers = periodic_runs.SquareCatchers(least)
        while at < len(words):
            step = draw.choice([1, 2, 7, 1000])
            catchers.append(words[at : at + step])
            at += step
        assert catchers.runs() == runs_by_brute_force(words, least)


def test_long_texts_take_time_in_proportion():
    catchers = periodic_runs.SquareCatchers()
    catchers.append(["a"] * 400_000)
    catchers.append(["b"] + ["c", "d"] * 100_000)
    assert catchers.runs() == [(0, 400_000, 1), (400_001, 200_000, 2)]


def test_runs_are_collapsed_to_one_period(spark, docs):
    draw = random.Random(1)
    odd = [None, "", " \n ", "a", "a " * 23, "a\t" * 24, "  x " * 30, "same text " * 12, "same text " * 12]
    texts = [*odd, *(" ".join(repetitive(draw)) for _ in range(60))]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(docs(texts)).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digests(docs(texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_brute_force(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(word for k, word in enumerate(words) if k not in dropped)
        assert [tuple(run) for run in found[i].runs] == runs and found[i].text == kept.decode()
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        row = digests[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(kept).hexdigest()
    assert periodic_runs.run_digests(docs([])).count() == 0


def kept_by_brute_force(texts):
    """Words outside all windows of 35 that begin at two places."""
    split = [(text or "").split() for text in texts]
    places = Counter(tuple(words[i : i + 35]) for words in split for i in range(len(words) - 34))
    kept = []
    for words in split:
        gone = {k for i in range(len(words) - 34) if places[tuple(words[i : i + 35])] > 1 for k in range(i, i + 35)}
        kept.append([word for k, word in enumerate(words) if k not in gone])
    return kept


@pytest.mark.parametrize("group", [8192, 3])
def test_repeated_passages_equal_brute_force(spark, docs, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)  # 3: nearly all groups are divided
    draw = random.Random(group)
    fresh = lambda n: [f"v{draw.randrange(10**6)}" for _ in range(n)]
    passages = [fresh(n) for n in (34, 35, 36, 50, 90, 300)]
    texts = [None, "", " \n ", "a", "copied short text", "copied short text", " ".join(passages[5]), " ".join(passages[5])]
    texts += ["x " * 34, "y " * 35, "z " * 36, " ".join(fresh(35) * 3)]
    for _ in range(60):
        words = fresh(draw.choice([0, 1, 40]))
        for _ in range(draw.randrange(4)):
            passage = draw.choice(passages)
            words += passage[draw.randrange(3) :][: draw.choice([33, 35, 60, 400])] + fresh(draw.choice([0, 1, 30]))
        texts.append("  ".join(words))
    kept = kept_by_brute_force(texts)
    found = repeated_passages.repeat_digests(docs(texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        words, rest = (texts[row.doc_id] or "").split(), kept[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(words) - len(rest)), row
        assert row.kept_sha256 == sha256(" ".join(rest).encode()).hexdigest()
    cleaned = repeated_passages.remove_repeats(docs(texts))
    assert cleaned.columns == docs([]).columns
    for row in cleaned.collect():
        whole = len(kept[row.doc_id]) == len((texts[row.doc_id] or "").split())
        assert row.text == (texts[row.doc_id] if whole else " ".join(kept[row.doc_id]))
    assert repeated_passages.repeat_digests(docs([])).count() == 0
