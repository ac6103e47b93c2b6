"""Corpus operators against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import mix
from regimelens.llm import fuzzy_lines
from regimelens.llm.components import connected_components
from regimelens.llm.fuzzy_lines import STRIDE, deduplicate_lines, shingles, similar_lines, strides
from regimelens.llm.language_id import fit_languages, identify_languages
from regimelens.llm.mixture import mix_sources
from regimelens.llm.near_documents import near_documents
from regimelens.llm.packing import best_fit, bin_cost, pack_documents
from regimelens.llm.repeated_passages import remove_repeated_passages, repeated_factors
from regimelens.llm.token_attribution import PATTERN, attribute, encode, section_tokens
from regimelens.llm.toxicity import EXCEPTIONS, Toxicity, evidence, fit_toxicity, score_toxicity


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    expected = groups({n for pair in links for n in pair}, links)
    assert sorted(map(tuple, found)) == sorted(expected.items())


def test_few_links_take_few_tasks(spark, monkeypatch):
    """A pass over few links does not leave a file for each shuffle partition."""
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 90, 3)] + [(i, i + 3) for i in range(30)], "a long, b long")
    held = {"spark.sql.shuffle.partitions": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in held}
    try:
        for key, value in held.items():
            spark.conf.set(key, value)
        found = connected_components(links)
        assert found.rdd.getNumPartitions() <= 2
        monkeypatch.setattr("regimelens.llm.components.BROADCAST_LINKS", 0)
        assert sorted(found.collect()) == sorted(connected_components(links).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_repeated_passages(docs, texts, no_docs):
    window, words = 13, {i: (t or "").encode().split() for i, t in texts}
    first: dict = {}
    for i in sorted(words):
        for p in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][p : p + window]), i)
    expected = {}
    for i, own in words.items():
        kept = [True] * len(own)
        for p in range(len(own) - window + 1):
            if first[tuple(own[p : p + window])] < i:
                kept[p : p + window] = [False] * window
        rest = b" ".join(w for w, k in zip(own, kept) if k)
        expected[i] = (len(own), kept.count(False), hashlib.sha256(rest).hexdigest())
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 10
    for r in repeated_factors(docs).collect():
        assert words[r.doc_id][r.start : r.start + r.n_words] == words[r.ref_doc][r.ref_start : r.ref_start + r.n_words]
        assert r.ref_doc < r.doc_id
    assert remove_repeated_passages(no_docs).count() == 0


def test_factors_follow_one_text(spark):
    """A passage copied from one document is one factor, although an even earlier one holds its middle."""
    words = [f"w{i}" for i in range(90)]
    rows = [(1, " ".join(["v", *words[20:40]])), (2, " ".join(["x", *words])), (3, " ".join(["y", *words, "z"])), (4, " ".join(words[15:50]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = sorted(map(tuple, repeated_factors(docs).select("doc_id", "start", "n_words", "ref_doc", "ref_start").collect()))
    assert found == [(2, 21, 20, 1, 1), (3, 1, 90, 2, 1), (4, 0, 35, 2, 16)]


def test_near_documents(docs, texts, no_docs):
    sets = {}
    for i, text in texts:
        words = (text or "").encode().split()
        sets[i] = {tuple(words[p : p + 5]) for p in range(len(words) - 4)} or ({(text,)} if words else set())
    links = [
        (a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    ]
    count = defaultdict(int)
    for a, b in links:
        count[a] += 1
        count[b] += 1
    expected = {i: (count[i], root, i == root) for i, root in groups(sets, links).items()}
    assert {r.doc_id: (r.n_links, r.class_id, r.kept) for r in near_documents(docs).collect()} == expected
    assert near_documents(no_docs).count() == 0


def test_rows_without_id_are_kept(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert [(r.doc_id, r.n_links, r.kept) for r in near_documents(docs).orderBy("doc_id").collect()] == [(None, 0, True)] * 2 + [(1, 0, True)]
    assert remove_repeated_passages(docs, 3).agg(F.sum("n_removed")).first()[0] == 0
    assert deduplicate_lines(docs).agg(F.sum("n_removed")).first()[0] == 0


def test_lines(spark, docs, no_docs):
    line = "The quick brown fox jumps over the lazy dog and runs away through the long green grass of the wide valley"
    near = line.replace("green", "greet")
    other = "Nothing in this sentence has anything to do with animals, colours, or any of the places named above"
    rows = [(2, f"{near}\n\n{other}"), (1, f"{line}\n{line}\nshort"), (3, f"short\n{other}!\nShort"), (4, None), (5, "")]
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.text for r in found] == [f"{line}\nshort", f"\n{other}", "Short", None, ""]
    assert [(r.n_lines, r.n_removed) for r in found] == [(3, 1), (3, 1), (3, 2), (0, 0), (1, 0)]
    clashing = spark.createDataFrame([(1, "one\ntwo\none", 7, 8, 9)], "doc_id int, text string, gone int, doc int, n_lines int")
    assert [tuple(r) for r in deduplicate_lines(clashing).collect()] == [(1, "one\ntwo", 7, 8, 3, 1)]
    whole = deduplicate_lines(docs)
    assert whole.columns == [*docs.columns, "n_lines", "n_removed"]
    lines = [x for r in whole.collect() for x in (r.text or "").split("\n") if x.strip()]
    assert len(lines) == len(set(lines))
    assert deduplicate_lines(no_docs).count() == 0


def test_texts_stay_in_place_if_few_lines_go(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"line {i % 3}\nanother line {i}") for i in range(9)], "doc_id long, text string")
    found = deduplicate_lines(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    monkeypatch.setattr("regimelens.llm.fuzzy_lines.BROADCAST_PLACES", 0)
    assert sorted(found.collect()) == sorted(deduplicate_lines(docs).collect())


def test_copies_of_a_line_are_hashed_once(spark, monkeypatch):
    docs, hashed = spark.createDataFrame([(i, f"a line of all\nline {i}\na line of all") for i in range(9)], "doc_id long, text string"), []
    monkeypatch.setattr(fuzzy_lines, "strides", lambda lines: hashed.append(lines.count()) or strides(lines))
    found = deduplicate_lines(docs).collect()
    assert hashed == [10]
    monkeypatch.setattr(fuzzy_lines, "BROADCAST_REPEATS", 0)
    assert sorted(found) == sorted(deduplicate_lines(docs).collect())


def test_large_and_small_buckets_give_the_same_groups(spark, monkeypatch):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage, tails = letters(150), [letters(60) for _ in range(40)]
    pairs = [(passage + t, f"{passage}{t[:30]}#{t[31:]}") for t in tails]
    for most in (0, 1000):
        monkeypatch.setattr(fuzzy_lines, "SMALL_BUCKET", most)
        assert all(joined(spark, pairs))


def joined(spark, pairs):
    """For each pair of lines, whether both end in one group."""
    lines = spark.createDataFrame([(x,) for pair in pairs for x in pair], "line string").select(F.xxhash64("line").alias("id"), "line")
    found = {r.line: r.component for r in similar_lines(lines).withColumnRenamed("node", "id").join(lines, "id").collect()}
    return [a in found and found[a] == found.get(b) for a, b in pairs]


def test_many_runs_of_a_line_share_a_row(spark):
    """Signatures take one row for each stride of runs, and no run is left out or added."""
    lengths = (1, 8, 9, 10, STRIDE + 8, STRIDE + 9, 500)
    lines = spark.createDataFrame([(n, "".join(chr(97 + i * i % 23) for i in range(n - 1)) + "é") for n in lengths], "id long, line string")
    rows, hashes = strides(lines)
    found = {n: set() for n in lengths}
    for row in rows.select("id", F.array(*hashes).alias("runs")).collect():
        found[row.id].update(row.runs)
    wanted = {r.id: set(r.runs) for r in shingles(lines).groupBy("id").agg(F.collect_set("h").alias("runs")).collect()}
    assert found == wanted
    assert rows.count() == sum(-(-max(n - 8, 1) // STRIDE) for n in lengths)


def test_similar_lines_that_share_a_passage_with_many_others(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage, tails = letters(150), [letters(60) for _ in range(150)]
    assert all(joined(spark, [(passage + t, f"{passage}{t[:30]}#{t[31:]}") for t in tails]))


def test_similar_lines_of_each_length(spark):
    rng = random.Random(6)
    pairs = [(line, f"#{line[1:]}") for n in (20, 40, 80, 300) for line in ("".join(rng.choices("abcdefghij ", k=n)) for _ in range(150))]
    found = joined(spark, pairs)
    assert all(sum(found[i : i + 150]) >= 147 for i in range(0, 600, 150))


def test_unrelated_lines_are_seldom_compared(spark, monkeypatch):
    """Few of the 8 million pairs of lines that share runs of characters by chance meet."""
    rng, compared = random.Random(7), []
    lines = spark.createDataFrame([("".join(rng.choices("ab", k=40)),) for _ in range(4000)], "line string")
    compare = fuzzy_lines._compared
    monkeypatch.setattr(fuzzy_lines, "_compared", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    similar_lines(lines.select(F.xxhash64("line").alias("id"), "line"))
    assert sum(compared) < 100_000


def test_packing(docs, no_docs, texts):
    sizes = {i: len((t or "").split()) for i, t in texts}
    sized = docs.select("doc_id", F.create_map(*[F.lit(x) for kv in sizes.items() for x in kv])[F.col("doc_id")].alias("n_words"))
    plan = pack_documents(sized, capacities=(64, 128, 512)).collect()
    parts, bins = defaultdict(list), defaultdict(list)
    for r in plan:
        parts[r.doc_id].append((r.start, r.length))
        if r.length:
            bins[r.sequence_id, r.capacity].append((r.offset, r.length))
    for i, size in sizes.items():
        assert sum(n for _, n in parts[i]) == size
        assert [s for s, _ in sorted(parts[i])] == list(range(0, max(size, 1), 512))
    assert len({b for b, _ in bins}) == len(bins)
    for (_, capacity), held in bins.items():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= capacity and capacity == min(c for c in (64, 128, 512) if c >= end)
    assert pack_documents(no_docs.withColumn("n_words", F.lit(1))).count() == 0
    assert best_fit([], (8,), 1) == ([], [], [])


def test_mixture(docs, texts, no_docs):
    found = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, _ in texts)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.copies <= 2 and r.taken == r.copies * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Fill sources by weight; whatever is above twice a source's size goes to the others.
    weights = dict(zip([*sorted(s for s in size if s is not None), None], [3, 1, 2, 3]))
    left, open_sources, expected = 1.5 * sum(size.values()), set(size), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= 2 * size[s]}
        for s in full or open_sources:
            expected[s] = 2.0 * size[s] if full else weights[s] * unit
        left -= sum(expected[s] for s in full)
        open_sources -= full or open_sources
    for s in size:
        assert math.isclose(target[s], expected[s], rel_tol=1e-9, abs_tol=1e-9)
        assert abs(taken[s] - target[s]) <= 0.05 * size[s] + 30
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert mix_sources(no_docs).count() == 0


def test_source_without_words(spark):
    rows = [(1, "a", None), (2, "a", ""), (3, "b", "one two three"), (4, "b", "four")]
    found = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert [(found[i].source_size, found[i].target, found[i].copies) for i in (1, 2)] == [(0, 0.0, 0)] * 2
    assert sum(r.taken for r in found.values()) > 0


def test_mixed_rows_without_id_and_repeated_rows(spark):
    rows = Counter({(5, "s", "one two"): 6, (None, "s", "three four"): 2, (None, "s", "five"): 1, (7, "s", None): 1, (8, "s", "six"): 1})
    docs = spark.createDataFrame(list(rows.elements()), "doc_id long, source string, text string")
    found = Counter(map(tuple, mix(spark, docs, "").collect()))
    assert found.keys() == rows.keys() and all(n <= found[row] <= 2 * n for row, n in rows.items())


def test_preference_raises_the_chance(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("a b").alias("text"), (F.col("id") % 2 * 4 + 1).alias("p"))
    mixed = mix_sources(docs, weights=(1.0,), share=0.5, preference=F.col("p")).groupBy(F.col("doc_id") % 2).agg(F.sum("copies")).collect()
    share = dict(map(tuple, mixed))
    assert share[0] + share[1] == 2000 and share[1] > 1.8 * share[0]


@pytest.mark.parametrize("rule", ["first", "last"])
def test_section_tokens(docs, texts, no_docs, rule):
    found = {r.doc_id: r for r in section_tokens(docs, rule=rule).collect()}
    for i, text in texts:
        assert len(found[i].section_tokens) == (0 if text is None else text.count("\n") + 1)
        assert sum(found[i].section_tokens) == found[i].n_tokens
    assert section_tokens(no_docs).count() == 0


def test_token_over_a_border():
    ends, borders = np.array([2, 5, 6]), np.array([3])
    assert attribute(ends, borders, "first").tolist() == [2, 1]
    assert attribute(ends, borders, "last").tolist() == [1, 2]


def test_toxic_terms_are_found_in_disguise():
    matcher = Toxicity({"moron": 5.0, "trash": 5.0}, EXCEPTIONS).matcher()
    # Abuse made up for the test, with digits and Cyrillic letters for Latin ones.
    assert evidence("you m0r0n", matcher) == evidence("you MОRОN", matcher) > 0
    assert evidence("oxymoron", matcher) == evidence("put it in the trash can", matcher) == evidence("", matcher) == 0


def test_toxicity_is_learned(spark, docs, texts, no_docs):
    # Insults made up for the test.
    rows = [(i, f"{t} {'blargh' if i % 2 else 'peace'} {i}", i % 2) for i, t in texts if t]
    labelled = spark.createDataFrame([*rows, (9000, None, 1), (9001, "x", None)], "doc_id long, text string, toxic int")
    model = fit_toxicity(labelled)
    assert "blargh" in model.weights
    score = {r.doc_id: r.score for r in score_toxicity(labelled, model).collect()}
    assert all((score[i] >= 0.5) == (label == 1) for i, _, label in rows)
    assert score[9000] < 0.5
    assert {r.score < 0.5 for r in score_toxicity(docs, fit_toxicity(labelled.where("toxic = 0"))).collect()} == {True}
    assert score_toxicity(no_docs, model).count() == 0


def test_languages(spark, docs, no_docs):
    # Two invented languages with letters in common.
    stems = {"aa": ("taro", "mika", "sona", "relo"), "bb": ("grscht", "plomf", "stirk", "brenk")}
    rows = [(i, " ".join(stems[lang][(i * k) % 4] for k in range(1, 30)), lang) for i in range(60) for lang in (("aa", "bb")[i % 2],)]
    labelled = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 -", None), (902, "taro", None)], "doc_id long, text string, lang string")
    model = fit_languages(labelled.where("doc_id < 30 or doc_id >= 900"))
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(labelled, model).collect()}
    assert all(found[i][0] == lang for i, _, lang in rows)
    assert found[900] == found[901] == ("und", 0.0) and found[902][0] == "aa"
    assert all(0 <= s <= 1 for _, s in found.values())
    assert identify_languages(docs, fit_languages(labelled.where("false"))).where("lang_pred <> 'und'").count() == 0
    assert identify_languages(no_docs, model).count() == 0


def test_mixture_does_not_depend_on_partitions(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice("abc"), "w " * rng.randint(1, 4)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    copies = [{r.doc_id: r.copies for r in mix_sources(docs.repartition(n)).collect()} for n in (3, 7)]
    assert copies[0] == copies[1]


def test_sequence_lengths_are_chosen_together():
    """The plan costs less than with any one length, and short pieces do not open long sequences."""
    rng = random.Random(9)
    lengths = sorted((min(4096, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)), reverse=True)
    sizes = (512, 1024, 2048, 4096)
    cost = lambda plan: sum(map(bin_cost, plan[2]))
    plan = best_fit(lengths, sizes)
    assert cost(plan) < cost(best_fit(lengths, (4096,))) and len(set(plan[2])) == 4
    for size in sizes[:-1]:
        short = [n for n in lengths if n <= size]
        assert cost(best_fit(short, sizes)) <= 1.001 * cost(best_fit(short, (size,)))
    assert best_fit([500] * 16, sizes)[2] == [512] * 16
    assert best_fit([700, 324, 324], sizes)[2] == [1024, 512]


def test_long_white_space(spark):
    encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks={bytes([i]): i for i in range(256)} | {b"  ": 256, b" a": 257, b"    ": 258}, special_tokens={})
    for space in (" " * 20_001, "\n" * 15_000 + " ", "\u2003 " * 8_000, " " * 12_000 + "\t"):
        for text in (space, f"a{space}", f"{space}a", f"b {space}a.{space}12{space}"):
            assert encode(encoding, text) == encoding.encode_ordinary(text)
    long = spark.createDataFrame([(1, "one" + " " * 1_500_000 + "two")], "doc_id long, text string")
    assert section_tokens(long).first().n_tokens > 2


def test_exceptions_in_long_texts():
    """Terms inside a harmless phrase do not count, however many there are."""
    matcher = Toxicity({"trash": 1.0}, ("trash can", "trash", "my trash can lid")).matcher()
    assert evidence("trash can " * 160_000, matcher) == 0
    matcher = Toxicity({"trash": 1.0}, ("trash can",)).matcher()
    assert evidence("trash can trash " * 100_000, matcher) == pytest.approx(100_000 / (1 + math.log1p(1_600_000 / 5000)))


def test_languages_learn_from_whole_texts(spark):
    """What tells two invented languages apart stands at the end of the training texts only."""
    ends = {"aa": "taro mika sona relo ", "bb": "grscht plomf stirk brenk "}
    rows = [(i, "0 1 2 3 4 5 6 7 8 9 " * 500 + ends[lang] * 60, lang) for i in range(20) for lang in (("aa", "bb")[i % 2],)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, ends["aa"]), (2, ends["bb"])], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()} == {1: "aa", 2: "bb"}


def test_fragments_are_drawn_less_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.repeat(F.lit("a "), (F.col("id") % 2 * 62 + 1).cast("int")).alias("text"))
    taken = dict(map(tuple, mix_sources(docs, weights=(1.0,), share=0.5).groupBy("size").agg(F.sum("copies")).collect()))
    assert taken[63] > 1.5 * taken[1] > 0
