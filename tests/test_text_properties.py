"""Quote-aware splitting of leg lines against a plain Python parser."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from legwise.functions.text import split_quoted_semicolon


def python_split(line: str) -> list[str]:
    """Split on ; outside double quotes, then drop quotes enclosing a field."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == ";" and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


field_text = st.text(alphabet=st.sampled_from(list('ab 1;-:.é"')), max_size=6)
quoted_field = field_text.filter(lambda s: '"' not in s).map(lambda s: f'"{s}"')
any_field = st.one_of(quoted_field, field_text.filter(lambda s: ";" not in s and '"' not in s))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(any_field, min_size=1, max_size=14).map(";".join), min_size=1, max_size=20))
def test_split_matches_python(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: list(r.f) for r in df.select("i", split_quoted_semicolon(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == python_split(line), line
