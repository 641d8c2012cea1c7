"""CSV field quoting round-trips through a standard CSV parser."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.functions.columns import csv_field

TEXT = st.one_of(st.none(), st.text(alphabet='ab ,"\n\r\té', max_size=6))


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_lines_parse_back_to_the_values(spark, values):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, a string, b string")
    lines = [r[0] for r in df.orderBy("i").select(
        F.concat_ws(",", csv_field("a"), csv_field("b"))).collect()]
    text = "\n".join(lines) + "\n"
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    assert parsed == [[a or "", b or ""] for a, b in values]
