"""Each injected case must be caught by its intended stage; clean documents must pass all stages."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loanrisk.sources.workspace import materialize
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, unpack_token_ids

CLEAN_DOCS = {doc_id: generate_text(doc_id, 200) for doc_id in range(100, 200)}
# Synthetic toxic documents. The last one is unlabeled.
TOXIC_DOCS = {
    doc_id: generate_text(doc_id, 200) + " you stupid scum"
    for doc_id in range(200, 221)
}
BENCHMARK_QUESTION = generate_text(300, 25)
INJECTED_DOCS = {
    301: CLEAN_DOCS[100],
    302: CLEAN_DOCS[101].replace(" ", " changed ", 1),
    303: generate_text(303, 90)
    + " "
    + " ".join(CLEAN_DOCS[102].split()[30:90])
    + " "
    + generate_text(304, 90),
    304: generate_text(305, 90)
    + " "
    + BENCHMARK_QUESTION.replace("a", "A").replace(" ", "", 2),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "xx",
                "source": "web",
                "n_chars": len(text),
            }
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": i, "toxic": int(i in TOXIC_DOCS)} for i in range(110, 220)
        ],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_QUESTION}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_or_modifies_only_expected_documents(
    spark, corpus_dir, odd_docs, ids_of
):
    docs = odd_docs.unionByName(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), True
    )
    texts, dropped, modified = (
        EDGE_CASE_TEXTS | CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS,
        {},
        {},
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == odd_docs.dtypes
        rows = docs.dropna(subset="doc_id").sort(docs.text.desc()).collect()
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
        prev_texts, texts = texts, {row.doc_id: row.text for row in rows}
        dropped[name] = prev_texts.keys() - texts.keys()
        modified |= {
            doc_id: name for doc_id, text in texts.items() if text != prev_texts[doc_id]
        }

    assert dropped == {
        "toxicity": TOXIC_DOCS.keys(),
        "near_dedup": {5, 7, 301, 302},
        "substring_dedup": set(),
        "decontamination": {304},
    }
    assert modified == {303: "substring_dedup"} and len(rows) == len(texts)
    ids_by_doc = {doc_id: [] for doc_id in texts}
    for piece in sorted(pack(spark, docs, corpus_dir).collect()):
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert ids_by_doc == {doc_id: ids_of(text) for doc_id, text in texts.items()}


def test_pipeline_packs_documents_that_pass_all_stages(corpus_dir, result_of):
    pieces = result_of(corpus_pipeline.run, corpus_dir).collect()
    assert sorted(piece.doc_id for piece in pieces) == [*CLEAN_DOCS, 303]


def test_output_is_unchanged_without_broadcast_joins(
    spark, corpus_dir, result_of, monkeypatch, session_settings
):
    expected = sorted(result_of(corpus_pipeline.run, corpus_dir).collect())
    monkeypatch.setattr("loanrisk.llm.corpus.BROADCAST_ROWS", -1)
    session_settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == expected


def test_empty_tables_produce_no_sequences(spark, corpus_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(f"{corpus_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
