from collections import Counter

import pytest

from ferrule.llm import quality


def direct(text):
    """The base counts, word by word."""
    text = text or ""
    words = text.encode().split()
    symbols = sum(c in "#*$%&|<>" for c in text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            dup += line in seen
            seen.add(line)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    covered = {i + k for i, r in enumerate(runs) if r in often for k in range(5)}
    chars = sum(len(w.decode()) for w in words)
    return len(words), chars, symbols, dup, len(covered)


ODD = [None, "", " \t\r\n", "#", "a b c d e a b c d e", "x " * 400, "é ñ ö\x1cß   漢字", "one\ntwo\none\n\n \n \none", "a|b <c>"]


def test_counts_match_a_direct_count(documents, prose):
    texts = ODD + [prose(i, 60) + "\n" + prose(i % 3, 30, 5) for i in range(30)] + [prose(1, 20_000, 50)]
    rows = quality.quality_verdicts(documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, chars, symbols, dup, repeated = direct(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (n, chars, dup, repeated)
        assert r.n_symbols == (symbols)
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert not (r.base_failed and r.kept)


def test_cutoffs_follow_each_source(documents, prose):
    code = [prose(i, 80).replace(" w1", " <w1>") for i in range(150)]    # symbols are usual here
    text = [prose(1000 + i, 80) for i in range(150)]
    both = documents([(i, t) for i, t in enumerate(code)], source="code").union(
        documents([(500 + i, t) for i, t in enumerate(text)], source="news")).union(
        documents([(900, code[0])], source="news"))
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(both).collect()}
    assert all(v for i, v in kept.items() if i != 900) and not kept[900]


def test_habits_of_a_group_move_all_its_cutoffs(documents, prose):
    """Made-up texts: half of one source's use some symbols, capitals, repeated lines and repeated words."""
    plain = [prose(i, 100) for i in range(300)]
    lively = [t + f" #{i} Wx Wy WZZ" + "\nsame line\nsame line\n" + t[:40] + " so so so" if i % 2 else t for i, t in enumerate(plain)]
    both = documents(plain, source="plain").union(documents(lively, source="lively"))
    measured = both.select("lang", "source", quality.text_stats("text").alias("stats"))
    quiet, loud = (next(r for r in quality.cutoffs(measured).collect() if r.cut_source == s) for s in ("plain", "lively"))
    assert all(quiet[f"cut_{m}"] < loud[f"cut_{m}"] for m in quality.SLACK)


@pytest.mark.parametrize("junk", [0.3, 0.6])
def test_frequent_junk_does_not_raise_the_cutoff(documents, prose, junk):
    bad = {i for i in range(200) if i % 10 < 10 * junk}                  # junk made up for the test
    texts = [prose(i, 50) + "".join(f" $$${k}" for k in range(30)) * (i in bad) for i in range(200)]
    kept = {r.doc_id for r in quality.quality_verdicts(documents(texts)).where("kept").collect()}
    assert kept == set(range(200)) - bad


def test_small_groups_and_null_keys_use_merged_sketches(spark, documents, prose):
    many = documents([(i, prose(i, 50)) for i in range(120)], source="news")
    few = documents([(200, prose(7, 50)), (201, prose(8, 50) + " $$$$" * 30)], lang=None, source=None)
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(many.union(few)).collect()}
    assert kept[200] and not kept[201]


def test_keeping_rows_leaves_columns_alone(documents, prose):
    from pyspark.sql import functions as F
    docs = documents([prose(1, 40), None, prose(1, 40), "short"]).withColumn("stats", F.lit(1)).withColumn("kept", F.lit("x"))
    out = quality.keep_good(docs)
    assert out.columns == docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 2]
    assert quality.keep_good(docs.limit(0)).count() == 0
    assert quality.quality_verdicts(documents([None, ""])).where("kept").count() == 0
