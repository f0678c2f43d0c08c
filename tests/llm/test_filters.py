"""Every filtering and mixing step passes the columns of its documents through unchanged, whatever they are called."""

from __future__ import annotations

import pytest

from creditlens.llm import contamination, mixing, secrets, simhash, toxicity
from creditlens.llm.labelled import labelled_sample, remainder

PASSAGE = "the amber lighthouse keeper counted seven quiet boats before breakfast and wrote their names down"
#: Names that the steps use for their own columns.
TAKEN = ("id", "row", "of", "by", "fp", "component", "cut", "drawn_of", "drawn_block", "draw", "doc", "turn", "labelled", "listed", "label",
         "block", "within", "seed", "item", "shift", "count", "key", "strong", "linked", "score", "words", "source")


@pytest.fixture(scope="module")
def docs(spark):
    texts = {1: "plain words about a garden and its gate", 2: f"copied: {PASSAGE}", 3: "token=abcdefgh12345",  # invented credential
             4: None, 5: "", 6: "vile words " * 3}
    rows = [(*("x" for _ in TAKEN), text, i) for i, text in texts.items()] + [(*(None for _ in TAKEN), "row without an id", None)]
    schema = ", ".join(f"{name} string" for name in TAKEN) + ", text string, doc_id long"
    return spark.createDataFrame(rows, schema)


def kept(frame):
    return sorted((r["doc_id"] or 0) for r in frame.collect())


def test_filters_keep_columns_and_clean_rows(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE, "x")], "item_id long, text string, doc string")
    labelled = [(i, "vile remarks", 1) if i % 10 == 0 else (i, f"topic{chr(97 + i % 26)} topic{chr(97 + i % 23)}", 0) for i in range(1000)]
    sample = spark.createDataFrame(labelled, "turn long, text string, label int")
    results = {
        "passages": (contamination.without_benchmark(docs, benchmark), [0, 1, 3, 4, 5, 6]),
        "credentials": (secrets.without_secrets(docs), [0, 1, 2, 4, 5, 6]),
        "copies": (simhash.keep_one_per_group(docs), [0, 1, 2, 3, 4, 6]),
        "toxic": (toxicity.without_toxic(docs, toxicity.fit(sample)), [0, 1, 2, 3, 4, 5]),
    }
    for name, (frame, expected) in results.items():
        assert frame.columns == docs.columns, name
        assert kept(frame) == expected, name
        assert frame.where("doc_id = 1").first() == docs.where("doc_id = 1").first(), name


def test_rows_without_an_id_and_repeated_ids_are_judged_by_their_text(spark):
    # the credentials are invented
    rows = [(None, f"copied: {PASSAGE}"), (None, "token=abcdefgh12345"), (None, "a quiet garden"), (7, f"copied: {PASSAGE}"),
            (7, "token=abcdefgh12345"), (7, "a green gate"), (8, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    clean = {(None, "a quiet garden"), (7, "a green gate"), (8, None), (8, "")}
    secret, copied = {rows[1], rows[4]}, {rows[0], rows[3]}
    assert {tuple(r) for r in contamination.without_benchmark(docs, benchmark).collect()} == clean | secret
    assert {tuple(r) for r in secrets.without_secrets(docs).collect()} == clean | copied


def test_mixture_keeps_the_columns_of_its_documents(docs):
    mixture = mixing.mix(docs)
    assert mixture.columns == [*docs.columns, "epoch", "place", "n_tokens"]
    assert kept(mixture.where("epoch = 0")) == [0, 1, 2, 3, 4, 5, 6]


def test_training_sample_ignores_other_columns(spark, docs):
    labels = spark.createDataFrame([(1, 1, "x"), (2, 0, "x"), (3, None, "x"), (6, 1, "x")], "doc_id long, toxic int, text string")
    sample = labelled_sample(docs, labels, "toxic", remainder("doc_id", 4) < 4, 2).collect()
    assert len(sample) == 2 and {r["label"] for r in sample} <= {0, 1}
