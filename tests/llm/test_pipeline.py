"""End-to-end tests for the corpus pipeline. The toxic text and email address are synthetic."""

import pytest

import corpus_pipeline
from mastbook.llm.documents import stored
from mastbook.llm.word_cache import load_tokenizer, read_tokenizer
from tests.llm.corpus import LONG_TEXT, make_edge_case_documents, generate_text
from tests.llm.test_classifiers import make_toxic_text
from tests.support import to_multiset, make_df

CLEAN_TEXTS = [generate_text(seed, 80) for seed in range(100, 300)]
TOXIC_TEXTS = [make_toxic_text(seed) for seed in range(300, 330)]
BENCHMARK_TEXT = generate_text(50, 30)
PII_TEXT = f"{generate_text(51, 30)} jo [at] example [dot] org"
TEXTS = [
    *CLEAN_TEXTS,
    *TOXIC_TEXTS,
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} again",
    f"{generate_text(52, 40)} {BENCHMARK_TEXT}",
    PII_TEXT,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(t, len(t)) for t in TEXTS],
            "doc_id long, text string, n_chars long",
        ),
        "labels": (
            [(int(t in TOXIC_TEXTS),) for t in CLEAN_TEXTS + TOXIC_TEXTS],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(BENCHMARK_TEXT,)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
        make_df(spark, rows_with_ids, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, corpus):
    tokenizer = load_tokenizer(read_tokenizer())
    expected_texts = dict(enumerate(CLEAN_TEXTS)) | {
        len(TEXTS) - 1: f"{generate_text(51, 30)} [EMAIL]"
    }
    rows = corpus_pipeline.run(spark, corpus).collect()
    actual = {row.doc_id: (row.n_chars, row.token_ids) for row in rows}
    assert actual == {
        doc_id: (len(text), tokenizer.encode(text).ids)
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("rows", [0, 100])
def test_all_stages_handle_edge_case_rows_and_empty_input(spark, corpus, rows):
    docs = make_edge_case_documents(
        spark, "toxicity", "component_id", "contaminated", "pii", "token_ids"
    )
    docs = docs.withColumn("n_chars", docs["doc_id"]).limit(rows)
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes
    encoded = corpus_pipeline.tokenize(spark, docs, corpus)
    assert to_multiset(encoded.select("doc_id")) == to_multiset(
        zip([1, 3, 4, 5, 6, 7, None, -8][:rows])
    )
    assert docs.where(docs["text"] == LONG_TEXT).count() == min(rows, 1)
