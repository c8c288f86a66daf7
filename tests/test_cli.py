import pytest

from vigil.cli import JOBS, main


def test_list_names_every_job_with_a_summary(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(JOBS)
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)


def test_serve_needs_a_source():
    with pytest.raises(SystemExit):
        main(["serve", "/tmp/nowhere"])


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/tmp/nowhere"])
