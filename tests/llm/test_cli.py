import pytest

from funnelhouse.llm import cli
from tests.llm.corpora import make_corpus, with_ids, tally

# Fake credential used only for testing.
SECRET_VALUE = "q7Zp2LmX9vB4nR8sT1wK"


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    make_corpus(spark, with_ids([f"token={SECRET_VALUE}", None])).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_prints_result_to_stdout(folder, capsys):
    cli.main(["quality_ablation", "--input", folder])
    assert "too_short" in capsys.readouterr().out


def test_writes_result_to_output_path(spark, folder):
    columns = ["path", "before", "value", "after", "is_secret"]
    spark.createDataFrame(
        [("", "key=", SECRET_VALUE, "", True)], columns
    ).write.parquet(f"{folder}/labelled_findings.parquet")
    cli.main(["scanned_secrets", "--input", folder, "--output", f"{folder}/report"])
    assert tally(
        spark.read.parquet(f"{folder}/report"), "doc_id", "start", "is_secret"
    ) == {(0, 6, True): 1}


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in cli.COMMANDS)
