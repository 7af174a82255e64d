from collections import Counter
from random import Random

import corpus_pipeline
from tallyhouse.llm.staging import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    junk,
    prose,
)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = Random(1)
    footer = prose(rng, 150, 10)
    single_line = prose(rng, 300, 300)
    clean_texts = {doc_id: prose(rng, 80) for doc_id in range(60)} | {60: single_line}
    texts = {
        **clean_texts,
        **{100 + n: junk(rng, 100) for n in range(12)},
        **dict(enumerate(EDGE_CASE_TEXTS, 150)),
        200: f"{prose(rng, 100)}\n{footer}",
        201: f"{prose(rng, 100)}\n{footer}",
        202: clean_texts[0],
        300: replace_random_words(rng, single_line, 2),
        None: prose(rng, 5000),
    }
    rows = [
        (doc_id, text, None, ["a", "b", None][len(text or "") % 3])
        for doc_id, text in texts.items()
    ]
    docs = documents(spark, [*rows, rows[1]])
    stage_outputs = {}
    for name, apply_stage in corpus_pipeline.STAGES[:-1]:
        result_df = apply_stage(spark, docs, "")
        assert result_df.dtypes == docs.dtypes and "Arrow" not in get_physical_plan(
            result_df
        )
        docs = materialize(result_df)
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "text")

    def count_doc_ids(stage):
        return Counter(doc_id for doc_id, _ in stage_outputs[stage])

    unique_ids = Counter([*clean_texts, 200, 201, None])
    assert count_doc_ids("quality_rules") == unique_ids + Counter([1, 202, 300])
    assert count_doc_ids("line_dedup") == unique_ids + Counter([1, 300])
    assert {
        doc_id for doc_id, text in stage_outputs["line_dedup"] if text != texts[doc_id]
    } == {201}
    assert count_doc_ids("near_duplicates") == unique_ids
    assert set(stage_outputs["source_mix"]) <= set(stage_outputs["near_duplicates"])
    assert max(count_doc_ids("source_mix").values()) == 2
    assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    expected_tokens = sum(
        len(token_ids(text)) + 1 for _, text in stage_outputs["source_mix"]
    )
    assert chunks_df.groupBy().sum("length").first()[0] == expected_tokens


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
