"""End-to-end tests of the corpus pipeline, using synthetic documents that exercise each stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lodgelens.llm.settings import resolve_tokenizer_path
from lodgelens.sources.tables import table_path, write_table
from tests.llm.corpus import documents, edge_case_rows, random_words, words
from tests.support.frames import table

ORIGINAL = random_words(200, 1000)
PASSAGE = random_words(60, 1001)
INJECTED_DOCS = {
    500: ORIGINAL,
    501: ORIGINAL,
    502: [*ORIGINAL, "and", "more"],
    503: random_words(80, 1002) + PASSAGE,
    504: PASSAGE + random_words(90, 1003),
}


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        i: random_words(60, i) + ["you", "stupid", "idiot"] * (i % 4 == 0)
        for i in range(120)
    } | INJECTED_DOCS
    rows = [
        (doc_id, " ".join(text), f"source{doc_id % 3}")
        for doc_id, text in texts.items()
    ] + edge_case_rows()
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    results = [write_table(docs, table_path(corpus_dir, "documents"))]
    labels = table(
        spark, "doc_id int, toxic int", [(i, int(i % 4 == 0)) for i in range(100)]
    )
    write_table(labels, table_path(corpus_dir, "labels"))

    def write_table_spy(df, path):
        results.append(write_table(df, path))
        return results[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "write_table", write_table_spy)
        assert corpus_pipeline.run(spark, corpus_dir) is results[-1]
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def dropped_doc_counts(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_toxicity_filter_drops_only_toxic_documents(stage_results):
    assert set(dropped_doc_counts(*stage_results[:2])) == set(range(0, 120, 4))


def test_deduplication_keeps_one_document_per_group(stage_results):
    assert dropped_doc_counts(*stage_results[1:3]) == dict.fromkeys(
        [501, 502, 9006, 9100, None], 1
    )


def test_duplicate_passage_is_kept_only_in_first_document(stage_results):
    before, after = (
        {(row.doc_id, row.text, row.n_chars) for row in rows}
        for rows in stage_results[2:4]
    )
    remaining_text = " ".join(INJECTED_DOCS[504][60:])
    assert after - before == {(504, remaining_text, len(remaining_text))} and len(
        after
    ) == len(before)


def test_mixing_upsamples_small_sources_at_most_three_times(stage_results):
    before, after = (
        Counter((row.doc_id, row.text) for row in rows) for rows in stage_results[3:5]
    )
    assert set(after) <= set(before) and max(after.values()) == 3
    assert all(words(text) for _, text in after)


def test_every_mixed_row_is_tokenized(stage_results):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    mixed, encoded = stage_results[4:]
    expected = Counter(
        (row.doc_id, tuple(reference_tokenizer.encode(row.text).ids)) for row in mixed
    )
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in encoded) == expected


def test_empty_corpus(spark, tmp_path):
    write_table(documents(spark, []), table_path(tmp_path, "documents"))
    write_table(
        table(spark, "doc_id int, toxic int", []), table_path(tmp_path, "labels")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
