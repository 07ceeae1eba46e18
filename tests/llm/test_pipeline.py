"""The whole pipeline over a small table of made-up documents."""

import json

import corpus_pipeline
from bailwatch.llm import token_counts


def test_pipeline_from_documents_to_sequences(spark, documents, tmp_path, monkeypatch):
    (tmp_path / token_counts.VOCABULARY).write_text(json.dumps({"model": {"merges": []}}))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    texts = [" ".join(f"word{(i * 31 + k) % 997}" for k in range(40)) for i in range(30)]
    rows = [(i, text, "web" if i % 2 else "book", "en") for i, text in enumerate(texts)]
    rows += [(100, texts[3], "web", None), (101, texts[4] + " end", "book", None), (102, "12 34", "web", None), (103, None, None, "en")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r["length"] > 0 and r["sequence_id"] is not None for r in packed)
    ids = {r["doc_id"] for r in packed}
    # the copy with the larger id and the near copy with the smaller one stay, as far as the mix takes them
    assert ids <= set(range(30)) - {3} | {100}
    assert len(ids) >= 20
