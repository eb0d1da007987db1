"""The command-line runner lists jobs and runs one over a table folder."""

import pytest

from ledgerline.__main__ import jobs, main


def test_runs_a_job_with_a_date(spark, data_root, capsys):
    main(["statistics_report", f"{data_root}/sf0.001", "--as-of", "2025-06-30"])
    out = capsys.readouterr().out
    assert "previous_year" in out and "2024" in out


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
