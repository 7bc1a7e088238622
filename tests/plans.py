"""Helpers for inspecting the physical plan of a DataFrame."""

import contextlib
import io
import re

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)
