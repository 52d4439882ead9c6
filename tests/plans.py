"""What a query moves between partitions, read from its plan."""

import re

from pyspark.sql import DataFrame


def _exchanges(found: DataFrame, capsys) -> list[tuple[str, str]]:
    """The columns that each exchange of the plan carries, and how it deals its rows."""
    capsys.readouterr()
    found.explain("formatted")
    return re.findall(r"^\(\d+\) Exchange *\nInput[^:]*: (.*)\nArguments: (.*)$", capsys.readouterr().out, re.MULTILINE)


def times_moved(found: DataFrame, capsys, *columns: str) -> int:
    """How many exchanges of the plan carry one of some columns."""
    return sum(any(re.search(rf"\b{c}#", row) for c in columns) for row, _ in _exchanges(found, capsys))


def dealt_by(found: DataFrame, capsys, column: str) -> list[list[str]]:
    """The columns by which each exchange that carries a column deals its rows."""
    return [re.findall(r"(\w+)#", by) for row, by in _exchanges(found, capsys) if re.search(rf"\b{column}#", row)]
