"""The whole corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import os

import pytest
import tiktoken

import corpus_pipeline
from rivulet.llm import byte_pairs

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, part int, spans string"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pipeline_takes_empty_tables_and_further_columns(spark, tmp_path):
    """Odd texts, and columns whose names the stages use themselves."""
    texts = [None, "", "a first text about rivers", "a first text about rivers", "something else entirely, on stones"]
    docs = spark.createDataFrame([(i, t, "en", None, 0, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)
    for name, rows in (("few", docs), ("none", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0

    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = corpus_pipeline.run(spark, f"{tmp_path}/few").collect()
    # The mix takes each text once or twice; of the two equal ones the first stays.
    assert {r.doc_id for r in found if r.n_tokens} == {2, 4}
    assert all(library.decode(list(r.ids)) == (texts[r.doc_id] or "") for r in found)
