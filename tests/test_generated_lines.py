"""Generated URLs and formatted lines, classified by Spark and by a plain
Python model of the same rules (Java-style split: empty fields at the end
dropped)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loglens.operators import cleaning
from loglens.sources.logs import parse_formatted_lines

PREFIX = "http://www.example.com/"
KEYWORDS = ("code", "article", "video")


def java_split(text, sep):
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_outcome(line):
    fields = java_split(line, "\t")
    url = fields[1] if len(fields) > 1 else None
    if url is None or not any(k in url for k in KEYWORDS):
        return "no_keyword"
    if len(fields) != 4:
        return "field_count"
    time, traffic = fields[0], fields[2]
    if not (re.fullmatch(r"[+-]?[0-9]+", traffic) and -(2**63) <= int(traffic) < 2**63):
        return "bad_traffic"
    begin = url.find(PREFIX) + len(PREFIX)
    if begin > len(url):
        return "short_url"
    segs = java_split(url[begin:].split("?")[0], "/")
    if len(segs) >= 2 and not (re.fullmatch(r"[+-]?[0-9]+", segs[1]) and -(2**63) <= int(segs[1]) < 2**63):
        return "bad_id"
    if len(time) < 10:
        return "short_time"
    if "null" in url:
        return "null_in_url"
    return "kept"


path_piece = st.sampled_from(
    ["video", "code", "article", "u", "VIDEO", "42", "007", "+5", "-3", "9223372036854775808", "",
     "x#y", "null", " 1", "é", "learn"]
)
url_strategy = st.builds(
    lambda head, parts, query: head + "/".join(parts) + query,
    st.sampled_from([PREFIX, "http://m.example.com/", "https://www.example.com/", "/", "", "-", "http://a.b/?to=" + PREFIX]),
    st.lists(path_piece, max_size=4),
    st.sampled_from(["", "?t=1", "?from=null", "/", "//", "?a/b"]),
)
line_strategy = st.builds(
    lambda time, url, traffic, ip, tail: "\t".join([time, url, traffic, ip]) + tail,
    st.sampled_from(["2024-03-10 10:00:00", "2024-03", "not-a-date", ""]),
    url_strategy,
    st.sampled_from(["12", "-", "1.5", " 3", "+7", "", "99999999999999999999"]),
    st.sampled_from(["192.0.2.1", "", "2001:db8::1"]),
    st.sampled_from(["", "\t", "\textra", "\t\t"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line_strategy, min_size=1, max_size=60))
def test_outcomes_match_model(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r["line_no"]: r["outcome"] for r in cleaning.with_outcome(parse_formatted_lines(df)).collect()}
    for i, line in enumerate(lines):
        assert got[i] == model_outcome(line), line
