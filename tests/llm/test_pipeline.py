"""Test the corpus pipeline stages, from raw documents to tokens."""

from collections import Counter

import corpus_pipeline
from quayside.llm import expected
from quayside.llm.corpus import SCHEMAS, read_table
from quayside.plans.scratch import materialize
from tests.llm.corpora import create_docs_df
from tests.support import create_df, collect_sorted_rows


def collect_stage_results(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return results


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    german_df = (
        read_table(spark, str(sample_dir), "documents")
        .filter("lang = 'de'")
        .orderBy("doc_id")
    )
    words = list(
        dict.fromkeys(word for row in german_df.collect() for word in row.text.split())
    )
    texts = [" ".join(words[start : start + 100]) for start in range(0, 2200, 100)]
    rows = [
        *(
            (doc_id, text, "de", f"s{doc_id % 2}", 0)
            for doc_id, text in enumerate(texts[:20])
        ),
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in ((30, None), (31, ""), (32, "1 2 3"))
        ),
        *((40, texts[0], "de", "s0", 0), (1, texts[1], "de", "s1", 0)),
        (50, texts[2] + " und", "de", "s0", 0),
        *(
            (None, texts[20], None, None, None),
            (60, f"{texts[21]} " * 2000, "de", "s2", 0),
        ),
    ]
    docs_df = create_docs_df(spark, rows, SCHEMAS["documents"])
    results = collect_stage_results(spark, docs_df, str(sample_dir))
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }

    assert all(df.columns == docs_df.columns for df in list(results.values())[:-1])
    assert id_counts["language_id"] == Counter([*range(20), 1, 40, 50, 60, None])
    assert id_counts["exact_dedup"] == Counter([*range(20), 50, 60, None])
    assert id_counts["near_dedup"] == Counter([*range(20), 60, None])
    assert (
        id_counts["source_mix"]
        == id_counts["bpe_encoding"]
        == Counter([*range(20), None] * 2 + [60])
    )
    assert results["bpe_encoding"].filter("NOT round_trips OR n_tokens < 100").isEmpty()


def test_run_encodes_one_doc_per_duplicate_group_and_keeps_only_final_table(
    spark, sample, scratch_dir
):
    rows = sample.run(corpus_pipeline.run)
    assert len(list(scratch_dir.iterdir())) == 1

    component_ids = {
        doc_id: component_id
        for doc_id, _, component_id, _ in sample.sql(expected.NEAR_DEDUP)
    }
    id_counts = Counter(row.doc_id for row in rows)
    assert (
        len({component_ids[doc_id] for doc_id in id_counts})
        == len(id_counts)
        > 0.7 * len(component_ids)
    )
    assert set(id_counts.values()) == {1, 2} and all(row.round_trips for row in rows)


def test_keeps_unlabelled_corpus_and_logs_warning(spark, tmp_path, caplog):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(["語", "1 2", None, "word"])
    ]
    docs_df = create_df(spark, SCHEMAS["documents"], rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, str(tmp_path))
    assert (
        collect_sorted_rows(filtered_df, "doc_id") == [(0,), (3,)]
        and "has a `lang`" in caplog.text
    )


def test_encoding_preserves_other_columns(spark, sample_dir):
    docs_df = create_df(
        spark, "text string, decoded_text int, encoded int", [("a", 1, 2)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.encode(spark, docs_df, str(sample_dir))
    ) == [(1, 2, [64], 1, True)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in tokens_df.columns and tokens_df.isEmpty()
