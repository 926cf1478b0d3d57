"""The command line lists every job and runs one."""

from statframe.__main__ import jobs, main


def test_list_prints_one_line_per_job(capsys):
    main(["list"])
    out = capsys.readouterr().out.strip().splitlines()
    assert len(out) == len(jobs())
