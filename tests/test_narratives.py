"""Key terms, entity trends and routing of narratives: hand-worked rows, independent SQL and a separable case."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from conftest import  tables_dir
from sheaf.operators.classify import TextClassifier
from sheaf.operators.topics import main_directions


def told(complaint_id, product, date, text):
    return {"complaint_id": complaint_id, "product": product, "date_received": date, "consumer_complaint_narrative": text}


@pytest.mark.parametrize("examples,want", [([], None), ([("a b", "P"), (None, "Q"), ("c", None)], "P"),
                                           ([("a", "Q"), ("a", "P"), ("a", "P")], "P")])
def test_a_classifier_without_a_choice(spark, examples, want):
    model = TextClassifier().fit(spark.createDataFrame(examples, "text string, label string"))
    new = spark.createDataFrame([("1", "a b c"), ("1", "x"), ("2", "")], "id string, text string")
    assert sorted(map(tuple, model.propose(new, "id").collect())) == [("1", want), ("2", want)]


def plain_mentions(rows) -> dict:
    """Complaints per (company, other company named in a narrative), by trying every name on every narrative."""
    rows = [(r["complaint_id"], (r["company"] or "").strip(" \t\r\n").lower(), r["consumer_complaint_narrative"]) for r in rows]
    names, found = {name for _, name, _ in rows if name}, defaultdict(set)

    def edge(text: str, at: int) -> bool:
        return not (0 <= at < len(text) and re.match(r"[^\W_]", text[at]))

    for complaint, company, text in rows:
        text = (text or "").lower()
        for name in (n for n in names if company and n != company and n in text):
            if any(edge(text, m.start() - 1) and edge(text, m.start() + len(name)) for m in re.finditer(f"(?={re.escape(name)})", text)):
                found[company, name].add(complaint)
    return {pair: len(ids) for pair, ids in found.items()}


def test_directions_are_learnt_from_filled_places(spark):
    rng = np.random.default_rng(4)
    rows = rng.random((200, 30)) * (rng.random((200, 30)) < 0.2) * np.arange(1, 31)
    vectors = spark.createDataFrame([(Vectors.sparse(30, [(int(i), float(r[i])) for i in np.flatnonzero(r)]),) for r in rows], ["v"])
    found = main_directions(vectors, "v", 3, "d").pc.toArray()
    want = np.linalg.svd(rows - rows.mean(0))[2][:3].T
    assert np.allclose(np.abs(found.T @ want), np.eye(3), atol=1e-6)
