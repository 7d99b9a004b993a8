"""Language-model scores against exact counts. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from netspend.llm import language_model

SCHEMA = "doc_id long, text string, score string"


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), None]


def texts(n, seed):
    rng = random.Random(seed)
    subjects, verbs = [f"thing{i}" for i in range(60)], [f"Does{i}" for i in range(20)]
    return [". ".join(f"the {s} {verbs[hash_of(s)]} of {rng.choice(subjects)}" for s in rng.choices(subjects, k=rng.randint(0, 30)))
            for _ in range(n)] + [None, "", "  ", "new words only", "the " * 3000, "É b x"]


def hash_of(word):
    return sum(map(ord, word)) % 20


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_BYTES": 3000, "PART_KEYS": 5000, "SENT_KEYS": 3000, "FREQUENT": 30}])
def test_scores(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(language_model, name, value)
    train, asked = texts(300, 1), texts(60, 2)
    frame = lambda t: spark.createDataFrame([(i, x, "mine") for i, x in enumerate(t)], SCHEMA)
    model = language_model.train(frame(train))
    assert not limits or len(language_model._groups(model)) > 1
    got = {r.doc_id: r for r in language_model.score(frame(asked), model).collect()}
    counts = Counter(w for t in train for w in words(t))
    pairs = Counter(p for t in train for p in zip([None, *words(t)], words(t)))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.total, model.distinct, len(got)) == (total, distinct, len(asked))
    differences = []
    for i, text in enumerate(asked):
        own, r = words(text), got[i]
        alone = [(counts[w] + 0.1) / (total + 0.1 * (distinct + 1)) for w in own]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.base_score == pytest.approx(sum(map(math.log10, alone)))
        exact = sum(math.log10((pairs[h, w] + counts[h] ** 0.9 * p) / (counts[h] + counts[h] ** 0.9) if h in counts else p)
                    for h, w, p in zip([None, *own], own, alone))
        differences.append((r.score - exact) / len(own))
    assert max(map(abs, differences)) < 0.3 and abs(np.mean(differences)) < 0.1
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_filter_levels():
    rng = np.random.RandomState(0)
    keys = rng.randint(0, 1 << 62, 5000).astype(np.uint64)
    counts = (rng.pareto(0.7, 5000) + 1).astype(np.int64)
    shared = language_model.CountFilter(64, {0: language_model.filter_part(np.tile(keys, 2), np.tile(counts, 2))})
    exact = np.searchsorted(language_model.COUNTS, 2 * counts, side="right")
    found = shared.levels(keys)
    assert (found >= exact).all() and (found == exact).mean() > 0.97
    assert (shared.levels(rng.randint(0, 1 << 62, 5000).astype(np.uint64)) > 0).mean() < 0.03


@pytest.mark.parametrize("remembered", [1_000_000, 300])
def test_frequent_keys_are_looked_up_once(monkeypatch, remembered):
    monkeypatch.setattr(language_model, "REMEMBERED", remembered)
    keys = np.random.RandomState(0).randint(0, 1 << 62, 1000).astype(np.uint64)
    counts = np.where(np.arange(1000) < 200, 5000, 1)
    shared = language_model.CountFilter(64, {0: language_model.filter_part(keys, counts)})
    first, asked, probed = shared.levels(keys), [], shared._probed
    monkeypatch.setattr(shared, "_probed", lambda some: asked.append(len(some)) or probed(some))
    assert (shared.levels(keys) == first).all() and sum(asked) == 800
    others = np.random.RandomState(1).randint(0, 1 << 62, 1000).astype(np.uint64)
    assert (shared.levels(np.append(others, keys))[1000:] == first).all() and len(shared.known) <= remembered


def test_no_training_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = language_model.train(empty)
    assert language_model.score(empty, model).count() == 0
    r = language_model.score(spark.createDataFrame([(None, "a b", "x")], SCHEMA), model).first()
    assert (r.n_tokens, r.n_known, round(r.base_score, 9), r.score) == (3, 0, 0, 0)
