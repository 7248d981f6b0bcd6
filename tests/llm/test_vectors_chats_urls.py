"""Vector links, chat formatting and the URL filter, on small made-up rows."""

import numpy as np

from accesslens.llm.chat_format import format_conversations, plain, read_turns
from accesslens.llm.url_filter import filter_urls
from accesslens.llm.vector_links import linked_vectors


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 64))
    rows = [(i, (centres[i % 20] + rng.normal(size=64) * 0.12).tolist(), i % 20 % 3) for i in range(300)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 1), (302, rows[0][1], None), (303, None, 0), (304, [], 0), (305, [0.0] * 64, 0),
             (306, [float("nan")] * 64, 0), (307, [None] * 64, 0), (308, [1.0, 0.0], 0), (309, [2.0, 0.1], 0)]
    usable = [(i, np.array(v), g) for i, v, g in rows if i < 302 or i > 307]
    links = {i: set() for i, *_ in rows}
    for i, x, g in usable:
        for j, y, h in usable:
            if i != j and g == h and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                links[i].add(j)
    group = {i: i for i in links}
    for _ in range(20):
        group = {i: min([group[i], *(group[j] for j in links[i])]) for i in links}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found == {i: (len(links[i]), group[i], group[i] == i) for i in links}
    assert sum(map(len, links.values())) > 100


def test_turns_come_back(spark):
    # Made-up turns that contain the format's own marks.
    marks = r"\### assistant: </turn> ok" + "\n\\"
    rows = [(1, 1, "assistant", marks), (1, 0, "user", None), (1, 2, None, "é"), (2, 0, "a: b\\", ""), (None, 0, "assistant", "x"),
            (3, 0, "assistant", "é1"), (3, 1, "assistant", "<2")]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert read_turns(found[1].text) == [("user", ""), ("assistant", marks), ("", "é")]
    assert read_turns(found[2].text) == [("a: b\\", "")] and len(found) == 4
    assert [plain(found[3].text[s.start:s.end]) for s in found[3].learned] == ["é1", "<2"]


def test_turns_without_a_conversation_stand_alone(spark):
    # Made-up turns.
    rows = [(None, i, "assistant", f"x{i}") for i in range(3)] + [(0, 0, "user", "a"), (0, 1, "assistant", "b")]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id is None, read_turns(r.text), [r.text[s.start:s.end] for s in r.learned]) for r in found) == [
        (False, [("user", "a"), ("assistant", "b")], ["b"]), *[(True, [("assistant", f"x{i}")], [f"x{i}"]) for i in range(3)]]


def test_rules_and_trees(spark):
    site = lambda i: f"https://shop-{i}-win.example.com/{i}{i}{i}?a={i}&b=1" if i % 3 == 0 else f"https://www.site{i}.example.org/en/page"
    rows = [(i, site(i), int(i % 3 == 0)) for i in range(300)]
    learned = spark.createDataFrame(rows[:200], "page_id long, url string, label int")
    odd = [(900, None, 0), (901, "no host", 0), (902, "http://A.Example.NET/en/x?y", 0), (903, "http://example.net/de/", 0), (904, "http://net", 0)]
    pages = spark.createDataFrame(rows[200:] + odd, "page_id long, url string, verdict int")
    found = {r.page_id: r for r in filter_urls(pages, learned, {"net/": "block", "example.net/en/": "allow"}).collect()}
    assert np.mean([(found[i].verdict == "block") == bool(label) for i, _, label in rows[200:]]) > 0.95
    assert (found[902].host, found[902].path, found[902].rule, found[902].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert (found[903].rule, found[903].verdict, found[904].rule) == ("net/", "block", None)
    assert (found[900].host, found[901].path) == ("", "")
    assert {r.verdict for r in filter_urls(pages, learned.limit(0), {}).collect()} == {"allow"}
