import pyarrow.parquet as pq
import pytest

from ledgerloom import cli


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_passes_options_to_job(odd, tmp_path, output_dir):
    result_path = str(tmp_path / "result")
    options = [
        "--output-dir",
        output_dir,
        "--now",
        "2030-01-01T00:00:00",
        "--result",
        result_path,
    ]
    cli.main(["expire_registry_rows", odd.path, *options])
    assert len(pq.read_table(result_path)) == sum(
        file["ttl"] is None for file in odd.file_registry
    )


def test_passes_source_options_to_streaming_job(odd, tmp_path, output_dir, capsys):
    cli.main(
        [
            "stream_dead_letters",
            odd.path,
            "--output-dir",
            output_dir,
            "--replay-batches",
            "2",
        ]
    )
    assert "first_failed_at" in capsys.readouterr().out
    assert len(list(tmp_path.glob("output/progress/commits/[0-9]"))) == 2


def test_passes_cleaning_flags_to_job(spark, odd, output_dir):
    cli.main(["stream_index_notes", odd.path, "--output-dir", output_dir, "--mask-pii"])
    stored_chunks = str(spark.read.parquet(f"{output_dir}/note_chunks").collect())
    assert "<TXN_ID>" in stored_chunks


def test_loads_model_from_import_path(odd, capsys):
    import_path = "ledgerloom.operators.annotation:baseline_annotator"
    cli.main(
        [
            "annotate_with_model",
            odd.path,
            "--load-annotator",
            import_path,
            "--show",
            "1",
        ]
    )
    assert "entities" in capsys.readouterr().out


def test_job_that_writes_requires_output_dir(odd, capsys):
    with pytest.raises(SystemExit):
        cli.main(["route_uploads", odd.path])
    assert "--output-dir" in capsys.readouterr().err
