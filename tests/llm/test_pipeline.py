"""The corpus pipeline from documents to tokens."""

import corpus_pipeline
from chanscope.llm import bpe


def test_all_stages_on_a_small_corpus(spark, data_root):
    root = f"{data_root}/sf0.001"
    table = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()
    docs = {r.doc_id: r.text for r in table}
    rows = corpus_pipeline.run(spark, root).select("doc_id", "text", "ids").collect()
    # The last document of a source's share is cut there.
    assert rows and all(docs[r.doc_id].startswith(r.text) for r in rows)
    assert sum(r.text != docs[r.doc_id] for r in rows) <= len({r.source for r in table})
    # Copies that differ in white space only have gone; the mix may repeat a document.
    texts = {r.doc_id: "".join(r.text.split()) for r in rows}
    assert len(set(texts.values())) == len(texts) > len(docs) / 2
    codec = bpe.default_codec()
    again = codec.encode([r.text for r in rows[:20]], None, {})
    assert [len(x) // 4 for x in again] == [len(r.ids) for r in rows[:20]]
