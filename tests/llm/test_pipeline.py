import random

import pytest

import corpus_pipeline
from funnelhouse.llm import pieces, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, with_ids, random_sentence

BENCHMARK_ITEM = random_sentence(random.Random(0), 25)


def write_input_folder(spark, path, rows):
    make_corpus(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(1)
    clean_text, original_text, unique_text = (
        random_sentence(rng, 80) for _ in range(3)
    )
    footer = "\n".join(random_sentence(rng, 5) for _ in range(20))
    retained_texts = {
        1: clean_text,
        2: original_text,
        3: footer,
        4: f"{unique_text}\n{footer}",
    }
    dropped_texts = [
        "too short",
        "spam " * 90,
        None,
        footer,
        f"{original_text} more",
        f"{random_sentence(rng, 60)} {BENCHMARK_ITEM}",
    ]
    folder = write_input_folder(
        spark,
        tmp_path,
        [*retained_texts.items(), (1, clean_text), *enumerate(dropped_texts, 10)],
    )

    result = corpus_pipeline.run(spark, folder)
    decoded_rows = (
        result.orderBy("doc_id")
        .select("doc_id", pieces.decode_ids("ids", queries.load_piece_model()))
        .collect()
    )
    assert [doc_id for doc_id, _ in decoded_rows] == [1, 2, 3, 4]
    assert [text for _, text in decoded_rows[:3]] == [clean_text, original_text, footer]
    assert (
        decoded_rows[3][1].startswith(unique_text)
        and decoded_rows[3][1].count("\n") < 7
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_clean_documents(spark, tmp_path, stage):
    rows = [
        (100, random_sentence(random.Random(2), 70)),
        (None, random_sentence(random.Random(3), 70)),
    ]
    folder = write_input_folder(spark, tmp_path, with_ids(EDGE_CASE_TEXTS) + rows)
    docs = queries.read_table(spark, folder, "documents")
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert (
        set(docs.filter("doc_id = 100 OR doc_id IS NULL").collect())
        <= set(result.collect())
        <= set(docs.collect())
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_calls = []

    def first_stage(spark, docs, folder):
        stage_calls.append("first")
        return docs.filter("doc_id > 0")

    def second_stage(spark, docs, folder):
        stage_calls.append("second")
        return docs.selectExpr(
            "doc_id", f"string(assert_true(doc_id < {len(stage_calls)})) AS checked"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    input_folder = write_input_folder(spark, tmp_path, with_ids("abc"))
    output_folder = f"{tmp_path}/stages"
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, input_folder, output_folder)
    corpus_pipeline.main(["--input", input_folder, "--output", output_folder])
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(
            spark, f"{input_folder}/", output_folder
        ).collect()
    ) == [1, 2]
    assert stage_calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="choose another folder"):
        corpus_pipeline.run(
            spark, write_input_folder(spark, tmp_path / "other", []), output_folder
        )


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_folder(spark, tmp_path, [])).collect()
        == []
    )
