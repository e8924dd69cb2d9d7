"""End-to-end tests for the command-line interface."""

import json

import pytest

from passagework.cli import main
from passagework.sources.tables import Table
from tests.comparing import collect_sorted_rows
from tests.doubles import make_questions_df


def test_pipeline_runs_end_to_end_and_is_idempotent(spark, tmp_path, capsys):
    landing, output, questions = (
        tmp_path / name for name in ("landing", "output", "questions")
    )
    landing.mkdir()
    (landing / "badges.txt").write_text(
        "Wear your badge. Report a lost badge within a day."
    )
    make_questions_df(spark, "I lost my badge").write.parquet(str(questions))
    command = [
        "run",
        f"--input={landing}",
        f"--questions={questions}",
        f"--output={output}",
    ]

    main([*command, f"--progress={tmp_path / 'progress'}"])
    output_paths = set(output.rglob("*"))
    main([*command, f"--progress={tmp_path / 'progress'}"])
    assert set(output.rglob("*")) == output_paths
    answers = Table(spark, f"{output}/answers").read()
    assert collect_sorted_rows(answers, "result") == [
        ("Report a lost badge within a day.",)
    ]

    main(["search", "badge", f"--output={output}"])
    assert capsys.readouterr().out.startswith(
        "Score: 0.3536 | Source: badges.txt\n  Wear your"
    )

    main(["sync", "--approximate", f"--output={output}"])
    main(
        [
            "search",
            "badge",
            "--approximate",
            f"--output={output}",
            "--columns",
            "chunk_index",
        ]
    )
    main(["status", "--wait=0", f"--output={output}"])
    hit, status = map(json.loads, capsys.readouterr().out.splitlines())
    assert (hit["chunk_index"], hit["score"], status["state"]) == (
        "0",
        0.353553391,
        "ONLINE",
    )

    make_questions_df(spark, None, "lost badge").write.parquet(f"{questions}2")
    main(
        ["answer", f"--questions={questions}2", f"--output={output}", "--max-tokens=2"]
    )
    assert ("Report a",) in collect_sorted_rows(
        Table(spark, f"{output}/answers").read(), "result"
    )


def test_saves_named_query_result(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "preview_recent_chunks",
            f"--data={awkward_dir}",
            f"--save={tmp_path}/preview",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 20


def test_query_fails_when_required_model_is_missing(spark, awkward_dir):
    with pytest.raises(SystemExit, match="needs a model"):
        main(["query", "judge_answer_quality", f"--data={awkward_dir}"])


def test_streaming_query_fails_when_table_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table at"):
        main(["query", "ingest_documents", f"--data={tmp_path}"])
