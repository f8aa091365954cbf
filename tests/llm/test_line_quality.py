import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import quality_rules
from corpusrank.llm.line_quality import judge_documents, measure
from tests.llm.samples import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)
    )


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab #\n\t\x0b\x1c é中", max_size=60))
def test_counts_match_a_plain_version(text):
    assert measure(text, "host")[:5] == plain_counts(text)


def test_lines_of_many_documents_are_removed_and_depleted_documents_rejected(spark):
    menu = prose(0, 60)
    own = [prose(i, 30) for i in range(1, 9)]
    texts = [f"{menu}\n{line}" for line in own] + [f"{menu}\n{prose(99, 200)}", None, "", prose(7, 80)]
    rows = {r.document.doc_id: r for r in judge_documents(documents(spark, texts), most_documents=5).collect()}
    # The first document that has the line keeps it; the others are left with 30 of 90 words.
    assert [rows[i].kept for i in range(8)] == [True] + [False] * 7
    assert rows[1].n_words_left == 30 and not rows[1].base_failed
    assert rows[8].kept and rows[8].n_words_left == 200
    assert rows[1].document.text == own[1] and rows[0].document.text == texts[0]
    assert rows[9].base_failed and rows[10].base_failed and rows[11].kept


def plain_verdicts(rows, most_documents):
    """Words left of each text, by comparing the lines of all documents of a host."""
    lines = {i: [line for line in text.split("\n") if line.split()] for i, _, text in rows}
    left = {}
    for i, host, text in rows:
        removed = 0
        for line in set(lines[i]):
            holders = [(j, tuple(sorted(set(lines[j])))) for j, other, _ in rows if other == host and line in lines[j]]
            if len({content for _, content in holders}) > most_documents and min(holders)[0] != i:
                removed += len(line.split()) * lines[i].count(line)
        left[i] = len(text.split()) - removed
    return left


def test_verdicts_equal_a_plain_comparison_in_any_layout(spark):
    rng = random.Random(8)
    pool = [f"{prose(i, rng.randint(1, 9))} {chr(97 + i)}" for i in range(20)]
    rows = [(i, rng.choice("ab"), "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(120)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(30)]
    expected = plain_verdicts(rows, 20)
    assert any(expected[i] < len(text.split()) for i, _, text in rows)
    for parts in (1, 7):
        rng.shuffle(rows)
        table = spark.createDataFrame(rows, "doc_id bigint, source string, text string").repartition(parts)
        judged = judge_documents(table, most_documents=20).collect()
        assert {row.document.doc_id: row.n_words_left for row in judged} == expected
        assert all(len(row.document.text.split()) == row.n_words_left for row in judged)


def test_other_hosts_and_copies_do_not_count(spark):
    menu = prose(0, 60)
    texts = [f"{menu}\n{prose(i, 30)}" for i in range(1, 9)]
    apart = documents(spark, texts, sources=[None, *"bcdefgh"])
    assert all(row.kept for row in judge_documents(apart, most_documents=5).collect())
    copies = documents(spark, [f"{menu}\n{prose(1, 30)}"] * 12)
    assert all(row.kept for row in judge_documents(copies, most_documents=5).collect())


def test_documents_that_share_several_lines_count_each(spark):
    shared = [prose(1000 + i, 10) for i in range(10)]
    texts = ["\n".join([*shared, prose(i, 60)]) for i in range(1, 81)]
    rows = {r.document.doc_id: r for r in judge_documents(documents(spark, texts), most_documents=50).collect()}
    assert [rows[i].n_words_left for i in range(80)] == [160] + [60] * 79


def test_shared_lines_stay_out_of_the_kept_documents(spark):
    menu = "Home  News 1\n \nAbout us"
    texts = [f"{menu}\n\n{prose(i, 60)}\n" for i in range(1, 61)]
    kept = {r.doc_id: r for r in quality_rules(spark, documents(spark, texts), "").collect()}
    assert kept[0].text == texts[0] and len(kept) == 60
    for i in range(1, 60):
        assert kept[i].text == f" \n\n{prose(i + 1, 60)}\n"
        assert kept[i].n_chars == len(kept[i].text) and kept[i].row == "kept as it is"


def test_repeated_rows_are_judged_one_by_one(spark):
    table = documents(spark, [prose(1, 60), None, prose(2, 60)])
    rows = judge_documents(table.union(table)).collect()
    assert sorted(r.document.doc_id for r in rows) == [0, 0, 1, 1, 2, 2] and len({r.row for r in rows}) == 6


def test_no_documents(spark):
    assert judge_documents(documents(spark, ["x"]).where("false")).count() == 0
