"""End-to-end tests that each pipeline stage takes effect and clean documents are retained."""

import corpus_pipeline
from assayer.execution import stage
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_sentence
from tests.support import make_df

BENCHMARK_ITEM = generate_sentence("item", 20)


def write_tables(spark, data_dir, rows):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", (1, BENCHMARK_ITEM)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    footer = "\n".join(generate_sentence(f"footer{n}", 5) for n in range(3))
    rows = [
        (1, f"{generate_sentence(1, 200)}\n{footer}"),
        (2, "buy $$$ now " * 40),
        (3, f"{generate_sentence(3, 80)}\n{footer}"),
        (4, f"{generate_sentence(1, 200)}\n{footer}"),
        (5, generate_sentence(1, 195)),
        (6, f"{generate_sentence(6, 80)} {BENCHMARK_ITEM} {generate_sentence(7, 80)}"),
        *make_edge_case_rows(),
    ]
    docs_df, rows_by_stage = write_tables(spark, tmp_path, rows), {}
    input_dtypes = docs_df.dtypes
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        rows_by_stage[name] = {row.doc_id: row for row in docs_df.collect()}

    clean_ids = {1, 3, 1000, 1100, None}
    assert {
        name: set(rows_by_id) ^ clean_ids for name, rows_by_id in rows_by_stage.items()
    } == {
        "quality_rules": {4, 5, 6},
        "line_dedup": {5, 6},
        "near_dedup": {6},
        "decontamination": set(),
        "packing": set(),
    }
    assert rows_by_stage["decontamination"][1].text == rows[0][1]
    assert rows_by_stage["decontamination"][3].text == generate_sentence(3, 80)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (packed_df.count(), packed_df.columns[-2:]) == (0, ["sequence_id", "offset"])
