"""Test that each corpus pipeline stage removes the expected synthetic documents."""

from pathlib import Path

import pytest

import corpus_pipeline
from cartlens.operators.frames import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_ROWS = [(n, generate_text(n, 200), "aa", "abc"[n % 3]) for n in range(30)]
CLEAN_ROWS.append((None, generate_text("x", 90), None, None))
REMOVED_ROWS_BY_STAGE = {
    "quality": [
        (100, None, None, None),
        (101, "", "aa", "a"),
        (102, "ta ke " * 50, "aa", "a"),
    ],
    "language": [(110, generate_text("foreign", 200, "cc"), None, "a")],
    "near_duplicates": [
        CLEAN_ROWS[0],
        (120, CLEAN_ROWS[1][1], "aa", "c"),
        (121, replace_random_words(CLEAN_ROWS[2][1], 0, 4), "aa", "a"),
    ],
    "decontamination": [
        (130, f"{generate_text('host', 200)}\n{BENCHMARK_ITEM}", "aa", "a")
    ],
}


def source(spark, source_dir: Path, rows) -> str:
    docs = literal_table(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    add_conflicting_columns(docs, "kept", "score", "copies").write.parquet(
        str(source_dir / "documents.parquet")
    )
    benchmark_df = literal_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(source_dir / "benchmark.parquet"))
    return str(source_dir)


def test_stages_remove_expected_rows_and_resume_from_checkpoint(
    spark, tmp_path, monkeypatch
):
    remaining_rows = CLEAN_ROWS + sum(REMOVED_ROWS_BY_STAGE.values(), [])
    source_dir = source(spark, tmp_path, remaining_rows)
    output_dir = tmp_path / "out"
    mixed_rows = collect_rows(
        corpus_pipeline.run_with_checkpoints(spark, source_dir, str(output_dir))
    )
    for stage_name, removed_rows in REMOVED_ROWS_BY_STAGE.items():
        for row in removed_rows:
            remaining_rows.remove(row)
        stage_df = spark.read.parquet(str(output_dir / stage_name))
        assert (
            stage_df.columns
            == spark.read.parquet(f"{source_dir}/documents.parquet").columns
        )
        assert_rows(stage_df.select("doc_id", "text", "lang", "source"), remaining_rows)
    assert {row[:4] for row in mixed_rows} <= set(CLEAN_ROWS)
    assert sum(len(row[1].split()) for row in mixed_rows) == pytest.approx(
        1.5 * 6090, abs=400
    )

    (output_dir / "mixing" / "_SUCCESS").unlink()
    completed_stages = [(stage_name, None) for stage_name in REMOVED_ROWS_BY_STAGE]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", completed_stages + corpus_pipeline.STAGES[-1:]
    )
    assert_rows(
        corpus_pipeline.run_with_checkpoints(
            spark, source_dir, str(output_dir), resume=True
        ),
        mixed_rows,
    )


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, source(spark, tmp_path, [])).isEmpty()
