import re

from claimwise.llm.quality_rules import apply_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines, seen, repeated = text.split("\n"), set(), 0
    for line in lines:
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered), failed


def test_counts_and_verdict(spark):
    """Made-up texts: plain prose, shouting, tables, repetition, and blank or missing ones."""
    prose = [" ".join(f"the {a}{b} of" for b in "bcdfg") + ".\nand é€ so on" for a in ("la", "me", "ni", "to", "su", "ki", "po", "ra")]
    plain = [" ".join(prose[i:] + prose[:i]) for i in range(8)]
    texts = [*plain, plain[0].upper().replace(" ", "!! "), plain[1].replace(" ", " | "), "a b c " * 40, "x\nx\n \n \nx \nx", "", None, "Word"]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, common int")
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == by_hand(text), text
    assert sorted(i for i in got if got[i].kept) == list(range(8))


def test_missing_language_and_empty_table(spark):
    schema = "doc_id long, text string, lang string"
    text = " ".join(f"w{i}" for i in range(60))
    got = apply_rules(spark.createDataFrame([(None, text, None), (1, "short", "xx")], schema)).collect()
    assert sorted((r.n_words, r.kept) for r in got) == [(1, False), (60, True)]
    assert apply_rules(spark.createDataFrame([], schema)).count() == 0
