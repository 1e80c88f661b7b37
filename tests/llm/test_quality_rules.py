import re
from collections import Counter

from pyspark.sql import functions as F

from flowyard.llm.quality_rules import clean_documents, line_passes
from tests.llm.rows import ODD_TEXTS, documents, invented_texts


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_brute_force(spark):
    base = invented_texts(40)
    texts = ODD_TEXTS + base + [t + "\n" + t for t in base[:9]] + [t + " " + " ".join(t.split()[3:11]) for t in base[9:20]]
    texts += ["a b c d e", "a a a a a a", "a b c d e a b c d e", "# * $ |x| <b>", "x\n x\nx\n\nx"]
    got = {r.doc_id: r for r in clean_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.kept and r.base_failed)


def test_failing_lines_are_removed(spark):
    # Made-up page furniture around made-up text.
    text = "The first line tells of a long walk by the sea.\nHome | News | Sport | About\nAccept cookies\n\nIt rained, so we went home early and read a book by the fire until it was dark."
    menu = "\n".join(["one | two | three | four | five", "NOW OR NEVER BUY THIS!!", "A short line of text that is kept."])
    clean, noisy = sorted(clean_documents(documents(spark, [text, menu])).collect(), key=lambda r: r.doc_id)
    assert clean.clean_text.split("\n") == [text.split("\n")[i] for i in (0, 3, 4)] and clean.kept
    assert noisy.clean_text == "A short line of text that is kept." and not noisy.kept and not noisy.base_failed


def test_short_sentences_with_a_symbol_are_kept(spark):
    # Made-up sentences, and menus and decoration.
    kept = ["Sales rose 4%.", "AT&T shares fell.", "It cost $5.", "The R&D budget is $3 or 4% of sales.", "He or/and she may come along."]
    lost = ["Home | News | Sport | About", "Start > Shop > Shoes > Boots", "*** new *** hot *** sale ***", "<b>Buy</b> <i>now</i> and save.", "the&&& to%%% of,&&& are&&& here."]
    for line in spark.createDataFrame([(x,) for x in kept + lost], "line string").select("line", line_passes(F.col("line")).alias("ok")).collect():
        assert line.ok == (line.line in kept), line.line


def test_empty_table(spark):
    assert clean_documents(documents(spark, [])).count() == 0
