"""These tests use nonsense words as placeholders for insults."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tripyard.llm import queries
from tripyard.llm.gru import ForwardPass, init_weights
from tripyard.llm.toxicity import drop_toxic, train_toxicity, with_toxicity
from tripyard.session import create_local_dataframe

LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_text_with_insults(insults, seed, length=120):
    words = generate_words(seed, length)
    rng = random.Random(seed)
    for insult in insults:
        words.insert(rng.randrange(length), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    insults = [
        [f"zyxwq{'abc'[n % 3]}", "Qwyjx!"][: 1 + n % 8 // 4] * 2 for n in range(200)
    ]
    texts = [
        make_text_with_insults(doc_insults if n % 4 == 0 else [], n)
        for n, doc_insults in enumerate(insults)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(202)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None, "?"]), "toxic", "digest"
    )
    return train_toxicity(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, w.shape) for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_logits = rng.normal(size=4)
    d_weights, d_inputs = ForwardPass(weights, inputs, mask, training=True).gradients(
        d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], d_weights[n]) for n in weights),
    ]:
        baseline = ForwardPass(weights, inputs, mask).logits @ d_logits
        values += (perturbation := 1e-7 * rng.normal(size=values.shape))
        delta = ForwardPass(weights, inputs, mask).logits @ d_logits - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_scores_every_window_and_generalizes_to_unseen_words(spark, model):
    clean_text = make_text_with_insults([], 1000, 30_000)
    cases = {
        clean_text: 0,
        f"{clean_text} zyxwqa qwyjx": 1,
        f"ZYXWQB, QWYJX {clean_text}": 1,
        make_text_with_insults(["zyxwqunseen zyxwqnew"], 1001): 1,
    }
    rows = with_toxicity(documents(spark, list(cases)), model).collect()
    assert [row.predicted for row in rows] == [cases[row.text] for row in rows]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, "fine", "fine", "zyxwqa qwyjx", "zyxwqa qwyjx"]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(8), 8, 8, None, None]), "score", "row"
    )
    scores = [row.score for row in collect_sorted_by_id(with_toxicity(docs, model))]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert (
        collect_sorted_by_id(drop_toxic(docs, model)) == collect_sorted_by_id(docs)[:-2]
    )


@pytest.mark.parametrize("texts", [[], ["only clean", "texts"]])
def test_scores_are_zero_when_training_data_is_missing_a_class(spark, texts):
    docs = documents(spark, texts)
    model = train_toxicity(
        docs, create_local_dataframe(spark, [(0, 0), (1, 0)], LABEL_SCHEMA)
    )
    assert [row.score for row in with_toxicity(docs, model).collect()] == [0] * len(
        texts
    )


def test_query_is_accurate_on_held_out_documents(spark, given_tables):
    data_dir = given_tables / "sf0.1"
    scored = queries.document_toxicity(spark, str(data_dir)).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.03
