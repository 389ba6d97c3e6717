"""Tests for behaviour shared by all row-wise operators."""

from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import create_df
from tidecast.llm import queries
from tidecast.llm.batches import iter_chunks
from tidecast.llm.boosted_trees import fit_forest
from tidecast.llm.decontamination import find_contamination, index_benchmark
from tidecast.llm.language import LanguageModel, identify_language
from tidecast.llm.licenses import scan_licenses
from tidecast.llm.quality_model import score_quality, compute_text_statistics
from tidecast.llm.quality_rules import apply_quality_rules
from tidecast.llm.secrets import find_secrets, redact_secrets
from tidecast.llm.unigram import PieceModel, encode_pieces
from tidecast.llm.url_filter import UrlIndex, filter_urls

OPERATORS = {
    "pieces": partial(
        encode_pieces, model=PieceModel({256: ("same", -1.0)}, range(256))
    ),
    "secrets": find_secrets,
    "licenses": scan_licenses,
    "urls": lambda docs: filter_urls(docs, build_url_index(docs.sparkSession), "text"),
    "scores": lambda docs: score_quality(
        docs,
        fit_forest(compute_text_statistics(pa.array(["a b", "#"])), np.array([1, 0])),
    ),
    "rules": apply_quality_rules,
    "language": partial(
        identify_language, model=LanguageModel.of({"en": ["same words"]})
    ),
    "contamination": lambda docs: find_contamination(
        docs, build_benchmark_index(docs.sparkSession)
    ),
}
INTERNAL_COLUMN_NAMES = [
    "body",
    "given",
    "input_0",
    "source",
    "words",
    "lines",
    "found",
    "c",
    "e",
    "i",
    "m",
    "s",
    "t",
    "a.b",
]


def build_url_index(spark) -> UrlIndex:
    return UrlIndex.build(
        create_df(spark, "host string, path string, verdict string", queries.URL_RULES)
    )


def build_benchmark_index(spark) -> list:
    return index_benchmark(
        create_df(spark, "item_id string, text string", [("1", "same words")])
    )


@pytest.fixture(params=OPERATORS)
def operator(request):
    return OPERATORS[request.param]


def test_handles_edge_case_rows_and_column_name_collisions(spark, operator):
    docs = documents(spark, EDGE_CASE_TEXTS)
    added_cols = operator(docs).columns[2:]
    colliding_exprs = [
        *(f"'old' AS {name.upper()}" for name in added_cols),
        *(f"int(NULL) AS `{name}`" for name in INTERNAL_COLUMN_NAMES),
    ]
    invalid_utf8_df = spark.sql("SELECT bigint(NULL), string(X'61FF62')")
    result_df = operator(
        docs.union(docs).union(invalid_utf8_df).selectExpr("*", *colliding_exprs)
    )
    assert result_df.columns == ["doc_id", "text", *INTERNAL_COLUMN_NAMES, *added_cols]

    rows = collect_sorted_by_id(result_df.drop("text"))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 1 and rows[:-1:2] == rows[1::2]
    null_output, empty_output = (
        {name: row[name] for name in added_cols} for row in (rows[0], rows[2])
    )
    assert null_output == empty_output and "old" not in null_output.values()


def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).toArrow().num_rows == 0


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_has_single_scan_and_no_shuffle(spark, small_dir, operator):
    result_df = operator(queries.read_table(spark, small_dir, "documents"))
    plan = get_physical_plan(
        result_df.where(f"hash({result_df.columns[-1]}) > 0").select(
            "doc_id", result_df.columns[-1]
        )
    )
    assert (
        plan.count("FileScan") == 1
        and plan.count("EvalPython") <= 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize("native", [find_secrets, redact_secrets, apply_quality_rules])
def test_quality_rules_and_secret_scans_use_no_python_udfs(spark, small_dir, native):
    plan = get_physical_plan(native(queries.read_table(spark, small_dir, "documents")))
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["", "abc", "x" * 50, "", "de", "f"] * 3
    chunks = [
        chunk.to_pylist()
        for chunk in iter_chunks(pa.array(texts, pa.large_string()), size=8)
    ]
    assert (
        sum(chunks, []) == texts
        and len(chunks) > 3
        and all(len("".join(chunk[:-1])) < 8 for chunk in chunks)
    )
