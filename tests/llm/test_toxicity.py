"""Test toxicity feature extraction and scoring of held-out documents. All abusive text here is synthetic."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lodgelens.llm import queries
from lodgelens.llm.toxicity import ToxicityModel, drop_toxic
from lodgelens.llm.toxicity_features import (
    FEATURES,
    LEARNED_LEXICONS,
    Lexicons,
    features,
)
from tests.llm.corpus import documents, edge_case_rows
from tests.support.frames import index_by_key, read_stored_rows, table, values


def invented(no):
    """Generate a document of random words. Every fifth has insults sharing a stem that is in no seed lexicon."""
    rng = random.Random(no)
    tokens = [
        "".join(rng.choices("aeioklmnst", k=rng.randint(2, 7)))
        for _ in range(rng.randint(20, 200))
    ]
    for i in range(0, len(tokens) * (no % 5 == 0), 15):
        tokens[i] = "grumb" + tokens[i]
    return no, " ".join(tokens), None


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9000, 0),
        (-5, 1),
    ]
    docs = documents(spark, [*map(invented, range(400)), *edge_case_rows()])
    return ToxicityModel.fit(
        docs, table(spark, "doc_id int, toxic int", labels), max_examples=350, trees=5
    )


def test_features():
    texts = [
        "You 1diot, you id!ot",
        "you",
        "IDIOT!!",
        "nooo i d i o t",
        "you are not at all the idiot",
        "",
        "b2b 2024",
    ]
    seed_lexicons = Lexicons.of(dict.fromkeys(LEARNED_LEXICONS, np.empty(0, np.uint64)))
    actual = pd.DataFrame(features(pa.array(texts), seed_lexicons), columns=FEATURES)
    assert actual.insults_count.tolist() == [1, 0, 1, 0, 1, 0, 0]
    assert actual.second_person_proximity.tolist() == pytest.approx(
        [1 + 1 / 3, 0, 0, 0, 0, 0, 0]
    )
    rate_columns = [
        "lookalike_rate",
        "capital_rate",
        "exclamation_rate",
        "stretched_letter_rate",
        "spaced_letter_rate",
    ]
    assert actual[rate_columns].idxmax().tolist() == [0, 2, 2, 3, 3]
    assert not actual.loc[5].any()


def test_learned_lexicon_detects_unseen_insult_variants(spark, model):
    docs = documents(spark, list(map(invented, range(1000, 1200))))
    filtered_df = drop_toxic(docs, model, threshold=0.7)
    assert filtered_df.dtypes == docs.dtypes
    assert values(filtered_df, "doc_id") == [i for i in range(1000, 1200) if i % 5]


def test_edge_cases_and_empty_input(spark, model):
    scores = [
        row.score
        for row in model.score(documents(spark, edge_case_rows()), "score").collect()
    ]
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score < 0.7 for score in scores
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, list(map(invented, range(3))))
    model = ToxicityModel.fit(docs, table(spark, "doc_id int, toxic int", labels))
    assert values(model.score(docs), "toxicity") == [score] * 3


def test_stored_documents(spark, data_dir, stored_texts):
    rows = index_by_key(queries.toxicity_scores(spark, data_dir), "doc_id")
    assert set(rows) == set(stored_texts)
    for row in rows.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labelled = [
        (row["toxic"], rows[row["doc_id"]])
        for row in read_stored_rows(data_dir, "labels")
    ]
    clean, toxic = (
        [row.predicted for label, row in labelled if row.held_out and label == target]
        for target in (0, 1)
    )
    assert np.mean(toxic) >= 0.7 and np.mean(clean) <= 0.02
