import pytest

from tallyworks.llm import queries
from tallyworks.llm.cli import main
from tallyworks.plans.registry import get_public_functions
from tests.support import assert_same_rows


def test_job_writes_full_query_result(spark, odd_corpus_dir, tmp_path):
    output_path = str(tmp_path / "contamination")
    main(["benchmark-contamination", odd_corpus_dir, output_path])
    assert_same_rows(
        spark.read.parquet(output_path),
        queries.benchmark_contamination(spark, odd_corpus_dir),
    )


@pytest.mark.usefixtures("spark")
def test_rejects_existing_output_path_before_reading_input(tmp_path):
    (tmp_path / "mine.txt").write_text("kept")
    with pytest.raises(SystemExit, match="exists already"):
        main(["quality-scores", str(tmp_path / "no-tables"), str(tmp_path)])
    assert [file.read_text() for file in tmp_path.iterdir()] == ["kept"]


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name.replace("_", "-") in help_text for name in get_public_functions(queries)
    )
