"""Render random records as CSV lines or XML rows, read them back, compare with the records."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.sources.csv_records import parse_csv_records

_FIELD_CHARS = st.sampled_from(list('ab Z9,"|()é\t-'))
_FIELD = st.text(_FIELD_CHARS, max_size=12)
_SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _csv_line(fields) -> str:
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return out.getvalue()


@_SETTINGS
@given(st.lists(st.tuples(_FIELD, _FIELD, _FIELD), min_size=1, max_size=30))
def test_csv_round_trip(spark, records):
    header = ("movieId", "title", "genres")
    lines = [",".join(header)] + [_csv_line(r) for r in records]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [tuple(r) for r in parse_csv_records(df, header).collect()]
    # A field written as nothing (empty, unquoted) reads back as NULL.
    want = [tuple(v if v != "" else None for v in r) for r in records if _csv_line(r) != ",".join(header)]
    assert got == want


_ATTR_CHARS = st.sampled_from(list('ab <>&"\'#+.é9-'))


_DATES = st.sampled_from(["2010-01-01", "2016-05-05", "2011-01-01", "&#50;010-01-01", "20&#49;6-02-02", "2&#48;11", "", "201"])
