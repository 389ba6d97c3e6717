import pytest

import corpus_pipeline
from tests.llm.texts import collect_sorted_by_id, generate_prose
from tests.support import create_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, body int, id int"
BENCHMARK_QUESTION = generate_prose(20, 50)
# Dummy value, not a real credential.
SECRET_KEY = "0123456789abcdef0123456789abcdef"


def write_documents(spark, input_dir, texts) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None, "own", None, 7)
        for doc_id, text in texts
    ]
    create_df(spark, DOCS_SCHEMA, rows).write.parquet(f"{input_dir}/documents.parquet")
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_prose(40_000, 4)
    texts = {
        0: None,
        1: "",
        2: generate_prose(100, 1).upper(),
        3: generate_prose(100, 1),
        4: generate_prose(100, 1) + " again",
        5: f"{generate_prose(100, 2)} {BENCHMARK_QUESTION}",
        6: f"{long_text} {BENCHMARK_QUESTION}.",
        7: f"{generate_prose(100, 3)} token: {SECRET_KEY}",
        None: generate_prose(100, 5),
    }
    input_dir = write_documents(spark, tmp_path, [*texts.items(), (7, texts[7])])
    docs = input_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        stage(spark, docs, input_dir).write.parquet(f"{input_dir}/{name}")
        docs = spark.read.parquet(f"{input_dir}/{name}")
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    assert ids_by_stage == [
        [None, 3, 4, 5, 6, 7, 7],
        [None, 3, 5, 6, 7],
        *[[None, 3, 6, 7]] * 3,
    ]
    rows = collect_sorted_by_id(docs)
    assert [row["text"] for row in rows] == [
        texts[3],
        f"{long_text} .",
        texts[7].replace(SECRET_KEY, "[REDACTED]"),
        texts[None],
    ]
    for row in rows:
        assert (
            row["n_chars"] == len(row["text"])
            and row["round_trip"]
            and row["n_tokens"] == len(row["ids"]) > 0
        )
        assert (row["lang"], row["source"], row["kept"], row["body"], row["id"]) == (
            None,
            "web",
            "own",
            None,
            7,
        )


@pytest.mark.parametrize("texts", [[], [(1, "too short")]])
def test_empty_or_fully_filtered_input_returns_empty_result(spark, tmp_path, texts):
    result_df = corpus_pipeline.run(spark, write_documents(spark, tmp_path, texts))
    assert "ids" in result_df.columns and result_df.isEmpty()


def test_retains_most_documents_and_removes_duplicates(spark, small_dir):
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, small_dir))
    assert len({row["text"] for row in rows}) == len(rows) and all(
        row["round_trip"] for row in rows
    )
    assert (
        0.5
        < len(rows) / spark.read.parquet(f"{small_dir}/documents.parquet").count()
        < 0.95
    )
