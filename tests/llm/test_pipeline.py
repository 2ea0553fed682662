"""The insult and email address in this module are synthetic test data."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.support import generate_prose, with_conflicting_columns
from tripyard.llm.bpe import default_tokenizer_path
from tripyard.llm.corpus import SCHEMAS, read_table
from tripyard.session import create_local_dataframe
from tripyard.storage.scratch import materialize

TOXIC_DOC_IDS = range(0, 120, 4)
TEXTS = {
    n: generate_prose(n) + " Zyxwq, zyxwq!" * (n in TOXIC_DOC_IDS) for n in range(120)
} | {
    120: generate_prose(1),
    121: generate_prose(1) + " More.",
    122: generate_prose(122) + " Write to ann@example.org.",
    123: None,
    124: "",
    125: generate_prose(125, 30_000),
    None: generate_prose(126),
}


def write_corpus(spark, directory, texts):
    docs = [
        (doc_id, text, None, None if doc_id == 125 else "web", len(text or ""))
        for doc_id, text in texts
    ]
    labels = [(doc_id, 1, int(doc_id in TOXIC_DOC_IDS)) for doc_id, _ in texts[:120]]
    for name, rows in (("documents", docs), ("labels", labels)):
        create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{directory}/{name}.parquet"
        )
    return str(directory)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's output for a corpus with a duplicate row and conflicting column names."""
    directory = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*TEXTS.items(), (2, TEXTS[2])]
    )
    docs = with_conflicting_columns(
        read_table(spark, directory, "documents"), "score", "size", "row", "token_ids"
    )
    rows_by_stage = {"input": docs.collect()}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, directory), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(outputs):
    assert len({tuple(rows[0].asDict()) for rows in list(outputs.values())[:-1]}) == 1


def test_removes_toxic_documents_then_duplicates(outputs):
    assert ids(outputs["input"]) - ids(outputs["toxicity"]) == Counter(TOXIC_DOC_IDS)
    assert ids(outputs["toxicity"]) - ids(outputs["near_dedup"]) == Counter(
        [2, 120, 121, 124]
    )


def test_pii_stage_only_modifies_documents_with_pii(outputs):
    (redacted_row,) = set(outputs["pii"]) - set(outputs["near_dedup"])
    assert redacted_row.text.endswith(
        "Write to [EMAIL]."
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert ids(outputs["pii"]) == ids(outputs["near_dedup"])


def test_bpe_stage_encodes_mixing_output_losslessly(outputs):
    assert set(outputs["mixing"]) <= set(outputs["pii"])
    assert max(ids(outputs["mixing"]).values()) == 2
    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    decoded = Counter(
        (row.doc_id, decode(row.token_ids), row.lossless) for row in outputs["bpe"]
    )
    assert decoded == Counter((row.doc_id, row.text, True) for row in outputs["mixing"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run(spark, write_corpus(spark, tmp_path, [])).collect() == []
