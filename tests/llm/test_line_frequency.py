"""Document counts against plain Python, and the verdict on lines that a host repeats."""

import random
import re

import pyarrow as pa
import pytest

from touchline.llm.line_frequency import judge_documents, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text or ""),
        "n_dup_lines": repeated,
        "n_repeat_words": len(covered),
    }


def test_counts_match_plain_python():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a\n" * 30, "ä ß x 🎉\x1c y", "a b c d e f g h " * 3, "x\r\nx\nx \n\x0bx"]
    for _ in range(300):
        texts.append("".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", "<", "\t", "🎉"]) for _ in range(rng.randint(0, 120))))
    found = measure(pa.record_batch({"text": pa.array(texts, pa.string())}))
    for name in plain_counts(""):
        assert list(found[name]) == [plain_counts(t)[name] for t in texts], name


@pytest.fixture(scope="module")
def judged(spark):
    def page(k):
        return "\n".join(["Home | About us | Contact", " ".join(f"own{k}word{j}" for j in range(30))])

    menu = "\n".join(f"menu entry number {j} of the site" for j in range(9))
    rows = [(k, page(k), "a.example", "x") for k in range(12)]
    rows += [(100 + k, f"{menu}\nonly {k}", "a.example", "x") for k in range(12)]
    rows += [(200, f"{menu}\nonly here", "b.example", "x"), (201, None, None, "x"), (202, "short text", None, None)]
    rows += [(203, "one two three four five six seven eight\n" * 9, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, host string")
    return {r.doc_id: r for r in judge_documents(docs, max_documents=10).collect()}


def test_common_lines_are_removed_and_own_text_stays(judged):
    assert all(judged[k].kept and judged[k].words_removed == 6 for k in range(12))


def test_depleted_documents_are_rejected_only_on_the_host_that_repeats_the_lines(judged):
    assert not any(judged[100 + k].kept or judged[100 + k].base_failed for k in range(12))
    assert judged[200].kept and judged[200].words_removed == 0


def test_short_null_and_repetitive_texts_fail_the_base_rules(judged):
    assert all(judged[k].base_failed and not judged[k].kept for k in (201, 202, 203))


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert judge_documents(docs).count() == 0
