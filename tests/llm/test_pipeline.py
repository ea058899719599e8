from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from seqlake.llm.frames import materialize
from seqlake.llm.packing import SequencePacker
from seqlake.llm.tokenizer import Tokenizer
from tests.support import read_table, collect_sorted_rows

CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "score",
    "fingerprint",
    "key_id",
    "position",
    "domain",
    "rate",
    "copies",
]


def run_all_stages(spark, docs, data_dir):
    results = [docs]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(materialize(run_stage(spark, results[-1], data_dir)))
    return results


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, docs, small_dir):
    longest = max(read_table(small_dir, "documents"), key=lambda row: len(row["text"]))
    words = longest["text"].split()
    benchmark_text = read_table(small_dir, "benchmark")[0]["text"]
    injected_texts = {
        9001: None,
        9002: "12 34 ?!",
        9003: longest["text"],
        9004: f"{longest['text']} and",
        9005: f"{' '.join(words[::-7])} {benchmark_text}",
    }
    rows = [(doc_id, text, None, None, None) for doc_id, text in injected_texts.items()]
    rows += [tuple(longest.values()), (None, " ".join(words[::5]), None, None, None)]
    input_df = docs.union(spark.createDataFrame(rows, docs.schema))
    input_df = input_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))

    *stage_dfs, packed = run_all_stages(spark, input_df, small_dir)
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    raw, filtered, deduped, decontaminated, mixed = (
        Counter(collect_sorted_rows(df)) for df in stage_dfs
    )
    assert (
        raw > filtered > deduped > decontaminated
        and mixed.keys() < decontaminated.keys()
    )
    assert {9001, 9002} <= {
        row[0] for row in raw - filtered
    } and filtered.total() > 0.97 * len(raw)
    assert {9003, 9004} <= {row[0] for row in filtered - deduped} and max(
        deduped.values()
    ) == 1
    assert 9005 in {row[0] for row in deduped - decontaminated} and None in {
        row[0] for row in decontaminated
    }
    assert max(mixed.values()) > 1
    unpacked = SequencePacker(Tokenizer.load()).unpack(packed)
    assert collect_sorted_rows(unpacked) == collect_sorted_rows(
        stage_dfs[-1], "doc_id", "text"
    )


def test_all_stages_handle_empty_input(spark, docs, small_dir):
    assert all(df.isEmpty() for df in run_all_stages(spark, docs.limit(0), small_dir))


def test_end_to_end_run_packs_most_documents(spark, docs, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0.5 < packed.select(explode("doc_ids")).distinct().count() / docs.count() < 1
