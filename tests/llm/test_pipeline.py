"""The corpus pipeline from end to end."""

import corpus_pipeline
from ledgerlake.llm import jobs


def test_pipeline_leaves_one_clean_copy_of_each_text(spark, odd_dir, scratch):
    docs = jobs.read_corpus(spark, odd_dir)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd_dir)
        result.write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        result = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
        kept[name] = {r["doc_id"] for r in result.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert result.columns == docs.columns
            docs = result
    known, unique, clean, mixed, written = kept.values()
    assert known > unique > clean >= mixed == written and len(clean) > 0.8 * len(known)
    assert jobs.read_corpus(spark, odd_dir).where("text is null").count() > 0
