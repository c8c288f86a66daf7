import ast
import contextlib
import pathlib
import random
import string
import sysconfig
from collections import Counter
from pydoc_data.topics import topics

from vigil.llm.quality import keep_good_documents, quality_report

SPACE = " \t\n\x0b\x0c\r"


def brute_counts(text):
    text = text or ""
    words = "".join("\x00" if c in SPACE else c for c in text).split("\x00")
    words = [w for w in words if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def prose(rng, n):
    """Made-up prose: sentences of words from many syllables, which compress as prose does."""
    syllables = [a + b for a in ("", *"bdfgklmnprst") for b in "a e i o u an er in on st".split()]
    words = ["".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3]))) for _ in range(n)]
    return " ".join(word.title() + "." if rng.random() < 0.1 else word for word in words)


def test_counts_equal_brute_force(make_docs, odd_texts):
    rng = random.Random(2)
    texts = [*odd_texts, *((100 + i, " ".join(rng.choices("abcdefgh", k=80)) + "\n#a\n\n#a |") for i in range(20))]
    found = quality_report(make_docs(texts)).collect()
    counts = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found]
    assert sorted(counts) == sorted(brute_counts(text) for _, text in texts)
    assert not any(r.kept for r in found if r.base_failed)


def test_bands_reject_repetitive_and_random_text(make_docs):
    rng = random.Random(4)
    texts = {i: prose(rng, 60 * 2**i) for i in range(1, 7)}
    texts |= {10 + i: " ".join(f"{rng.choice(['buy', 'cheap', 'best'])} item {n}" for n in range(100 * i)) for i in range(1, 5)}
    texts |= {20 + i: " ".join("".join(rng.choices(string.printable[:94], k=40)) for _ in range(60 * i)) for i in range(1, 5)}
    docs = make_docs(texts)
    left = keep_good_documents(docs)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == [*range(1, 7)]


def test_prose_with_incompressible_passages(make_docs):
    rng = random.Random(7)
    noise = lambda n: " ".join("".join(rng.choices(string.printable[:94], k=40)) for _ in range(n // 41))  # made up for the test
    story = prose(rng, 4_000)
    texts = {1: story[:11_000], 2: story[:11_000] + noise(9_000), 3: noise(4_000) + story[:16_000], 4: story[:1_100] + noise(850)}
    assert [r.doc_id for r in keep_good_documents(make_docs(texts)).collect()] == [1]


def public_prose():
    """English text that comes with every Python: its manual and the descriptions of its
    modules, without paragraphs that mostly say what others said."""
    parts = [part for topic in topics.values() for part in topic.split("\n\n")]
    for path in sorted(pathlib.Path(sysconfig.get_path("stdlib")).rglob("*.py")):
        if "test" not in str(path) and "site-packages" not in str(path):
            with contextlib.suppress(SyntaxError, ValueError, RecursionError):
                nodes = ast.walk(ast.parse(path.read_text(encoding="utf-8")))
                found = [ast.get_docstring(node) or "" for node in nodes if isinstance(node, (ast.Module, ast.ClassDef, ast.FunctionDef))]
                parts += [part for text in found for part in text.split("\n\n")]
    kept, seen = [], set()
    for part in parts:
        words = part.split()
        windows = set(zip(words, words[1:], words[2:], strict=False))
        if len(words) > 30 and ". " in part and ">>>" not in part and len(windows & seen) < 0.25 * len(words):
            kept.append(part)
            seen |= windows
    return "\n\n".join(kept)


CYRILLIC = str.maketrans(
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "абцдефгхийклмнопярстувжшызАБЦДЕФГХИЙКЛМНОПЯРСТУВЖШЫЗ"
)
# The first articles of the Universal Declaration of Human Rights.
RUSSIAN = """Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны
поступать в отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, провозглашенными
настоящей Декларацией, без какого бы то ни было различия, как-то в отношении расы, цвета кожи, пола, языка, религии, политических
или иных убеждений, национального или социального происхождения, имущественного, сословного или иного положения. Каждый человек
имеет право на жизнь, на свободу и на личную неприкосновенность. Никто не должен содержаться в рабстве или в подневольном состоянии;
рабство и работорговля запрещаются во всех их видах."""


def test_real_prose_of_all_lengths_is_kept(make_docs):
    prose_text = public_prose()
    sizes = [2_000 * 4**i for i in range(6) if 2_000 * 4**i <= len(prose_text)]
    assert sizes[-1] >= 500_000
    texts = {i: prose_text[:size] for i, size in enumerate(sizes)} | {10 + i: prose_text[-size:] for i, size in enumerate(sizes)}
    texts |= {20 + i: text.translate(CYRILLIC) for i, text in texts.items()} | {50: RUSSIAN, 51: prose_text}
    report = {r.doc_id: r for r in quality_report(make_docs(texts)).collect()}
    assert {i: report[i] for i in texts if not report[i].kept} == {}


def test_repetitive_and_random_text_of_all_lengths_is_rejected(make_docs):
    rng = random.Random(12)
    texts = {}
    for i, size in enumerate([2_000 * 4**i for i in range(6)]):
        # Made up for the test: a template filled with numbers, and keys.
        listing = " ".join(f"buy {rng.randrange(10**5)} cheap {rng.randrange(10**5)} now" for _ in range(size // 22))
        keys = " ".join("".join(rng.choices(string.printable[:94], k=40)) for _ in range(size // 41 + 10))
        texts |= {i: listing, 10 + i: listing.translate(CYRILLIC), 20 + i: keys[: max(size, 2_500)]}
    report = {r.doc_id: r for r in quality_report(make_docs(texts)).collect()}
    assert {i: report[i] for i in texts if report[i].kept} == {}


def test_empty_table(make_docs):
    assert quality_report(make_docs({})).collect() == []
