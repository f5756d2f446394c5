"""The command-line entry: job listing and threshold overrides."""

import pytest

from legwise.__main__ import jobs, main, parse_params


def test_parse_params():
    p = parse_params(["atypical_min_legs=50", "ghost_min_share=0.9", "speed_hi_kmh=1000"])
    assert p.atypical_min_legs == 50 and p.ghost_min_share == 0.9 and p.speed_hi_kmh == 1000.0
    with pytest.raises(SystemExit):
        parse_params(["no_such_threshold=1"])
    with pytest.raises(SystemExit):
        parse_params(["distance_bands=1"])


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(jobs()) >= 78
    assert all(len(line.split(None, 1)) == 2 for line in out)
