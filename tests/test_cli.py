"""The command line lists jobs, runs one, and writes its result to a new folder."""

import os
import tempfile

from callsight.__main__ import main
from tests.conftest import data_dir


def test_list(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "trending_topics" in names and "heatmap_view" in names and "_company" not in names


def test_run_and_write(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["company_names", data_dir("sf0.001"), "--output", out, "--format", "json", "--master", "local[2]"])
    rows = spark.read.json(out).collect()
    assert rows and {"uri", "name", "lookup_uri"} <= set(rows[0].asDict())


def test_params_are_parsed(spark, capsys):
    main(["trending_topics", data_dir("sf0.01"), "--param", "days=720", "--param", "sector=Power Diversified",
          "--show", "3", "--master", "local[2]"])
    assert "topic_frequency" in capsys.readouterr().out
