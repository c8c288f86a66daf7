from collections import defaultdict

from vigil.llm.line_dedup import drop_common_lines

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    return line.strip(SPACE).encode().lower().decode()


def brute_force(texts, min_docs=3, min_chars=20):
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != doc_id
        left = [line for line in lines if not gone(key(line))]
        out[doc_id] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


NOTICE = "This notice stands below every page"


def test_equals_brute_force(make_docs, odd_texts):
    texts = {i: text for i, text in odd_texts if i is not None}
    texts |= {20 + i: f"Line {i}\n {NOTICE}\t\r\n\n{NOTICE.upper()}\nlast line of text {i % 2} here" for i in range(9)}
    texts |= {40: "long line of a notice here", 41: "\nlong line of a notice here \n", 42: NOTICE, 43: f"{NOTICE}\n"}
    docs = make_docs(texts)
    found = drop_common_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == brute_force(texts)


def test_repeated_and_missing_ids(make_docs):
    texts = [(1, NOTICE), (1, f"other\n{NOTICE}"), (2, NOTICE), (None, NOTICE), (2, NOTICE)]
    found = sorted(((r.doc_id or 0, r.text) for r in drop_common_lines(make_docs(texts)).collect()))
    assert found == [(0, NOTICE), (1, ""), (1, "other"), (2, NOTICE), (2, NOTICE)]


def test_empty_table(make_docs):
    assert drop_common_lines(make_docs({})).collect() == []
