import pyarrow as pa

import corpus_pipeline
from pixelyard.llm.pieces import load_transducer
from pixelyard.session import create_local_dataframe, materialize
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Two synthetic languages.
ALPHABETS = {"aa": "abcdefghijklm", "bb": "nopqrstuvwxyz"}


def text(seed, n_words=100):
    return generate_text(n_words, seed, ALPHABETS["aa"])


def write_tables(spark, data_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(
        spark, benchmark_rows, "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(40, doc_id, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 10)
    ]
    retained_rows = [
        *clean_rows,
        (20, text(20, 60_000), None),
        (None, text(21), "aa"),
        (22, text(22), "aa"),
    ]
    duplicate_line_row = (23, f"{text(23)}\nx{text(22)}", "aa")
    dropped_by_stage = {
        "language_id": [(30, None, "aa"), (31, "", None), (32, "12 34", "bb")],
        "line_dedup": [(33, text(22), "aa")],
        "jaccard_join": [(34, f"{text(22)} {text(34, 5)}", "aa"), retained_rows[-1]],
        "decontamination": [
            (35, f"{text(35)} {text(99, 10)}", "aa"),
            (None, f"{text(99, 12)}. {text(36)}", None),
        ],
    }
    rows = [
        *retained_rows,
        duplicate_line_row,
        *(row for stage_rows in dropped_by_stage.values() for row in stage_rows),
    ]
    data_dir = write_tables(
        spark, tmp_path, [(*row, None, None) for row in rows], [(1, text(99, 20))]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for row in dropped_by_stage[stage_name]:
            rows.remove(row)
        if stage_name == "line_dedup":
            rows[rows.index(duplicate_line_row)] = (23, text(23), "aa")
        assert docs_df.dtypes == input_dtypes
        assert_rows(docs_df.select("doc_id", "text", "lang"), rows)
    assert docs_df.filter("n_chars = length(text)").count() == len(rows)

    expected_ids = (
        load_transducer().encode(pa.array([row[1] for row in rows])).to_pylist()
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert_rows(
        encoded_df,
        [
            (row[0], len(token_ids), token_ids, True)
            for row, token_ids in zip(rows, expected_ids)
        ],
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert encoded_df.columns == ["doc_id", "n_tokens", "token_ids", "round_trip"]
    assert encoded_df.count() == 0
