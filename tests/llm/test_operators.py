"""Each corpus operator on small made-up texts, against plain Python, with odd rows."""

import collections
import hashlib
import json
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargowatch.llm import byte_pairs, chat, exact_dedup, factorisation, language_model, mixing, quality_rules, repeats, set_join, toxicity
from cargowatch.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, size string, document string, learn string"


def corpus():
    """Made-up texts: copies, near copies, shared passages, odd white space, no text, one very long text."""
    dice = random.Random(4)
    words = [a + b for a in "ka lo mi ne su to".split() for b in "ra xe vi po du the".split()] + ["the", "of", "Is"]
    say = lambda n: [dice.choice(words) for _ in range(n)]
    base, passage = say(120), say(60)
    texts = [None, "", "", "  \n ", "one", "One", "a b c", "a  b\tc", "é’s \x85 ½x y 'll  go", " ".join(say(20_000)), " ".join(["again"] * 90)]
    texts += [" ".join(base)] * 3 + ["\n".join(base)]
    for k in range(6):
        near = list(base)
        near[20 * k] = "changed"
        texts.append(" ".join(near))
    texts += [" ".join(say(70) + passage + say(30)) for _ in range(4)] + [" ".join(say(n)) for n in (34, 35, 36, 200)]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ("b", "a", None)[i % 3], len(t or ""), "k", "s", "d", "l") for i, t in corpus()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def rows_by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words_of(text):
    return (text or "").encode().split()


def lowered(text):
    return words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_equal_texts(docs):
    groups = collections.defaultdict(list)
    for i, t in corpus():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    found = rows_by_id(exact_dedup.equal_texts(docs))
    for members in groups.values():
        for i in members:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (min(members), len(members), i == min(members))
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_perfect_hash_gives_every_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    slots = exact_dedup.PerfectHash.build(digests).slots(digests)
    assert sorted(slots) == list(range(5000))


def linked_by_hand(texts, words, percent):
    sets = {i: {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if (w := lowered(t)) else set() for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    return sets, root


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_similar_sets(docs, words, percent):
    sets, root = linked_by_hand(corpus(), words, percent)
    found = rows_by_id(set_join.link_similar(docs, words, percent))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_long_patterned_words_differ(spark):
    """Made-up words: a pattern that goes on with its own mirror image, and the same with both letters swapped."""
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    texts = ["".join("ab"[b ^ swap] for b in bits[:length]) for length in (1024, 2048) for swap in (0, 1)]
    docs = spark.createDataFrame([*enumerate(texts), (4, texts[0].upper())], "doc_id long, text string")
    found = rows_by_id(set_join.link_similar(docs, words=4, percent=85))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {0: (1, 0), 1: (1, 1), 2: (1, 2), 3: (1, 3), 4: (1, 0)}


def test_links_inside_a_large_family():
    """Variants of one made-up set, so that answers are derived from one another."""
    dice = random.Random(2)
    sets = []
    for _ in range(150):
        own = set(range(1, 101)) - {dice.randrange(1, 101) for _ in range(dice.randrange(12))} | {dice.randrange(200, 300) for _ in range(dice.randrange(12))}
        sets.append(np.array(sorted(own), np.uint64))
    root = list(range(150))
    for _ in range(8):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                both = len(np.intersect1d(a, b))
                if 100 * both >= 85 * (len(a) + len(b) - both):
                    root[i] = root[j] = min(root[i], root[j])
    found = set_join.link_sets(sets, 85)
    assert len(set(root)) > 1
    assert len(set(zip(root, found.tolist()))) == len(set(root)) == len(set(found.tolist()))


def test_components(spark):
    edges = [(k, k + 1) for k in range(1, 20)] + [(40, 50), (50, 40), (60, 60), (None, 3)]
    found = connected(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.root) for r in found.collect()} == {(k, 1) for k in range(2, 21)} | {(50, 40)}


def test_repeated_passages(docs):
    seen = collections.Counter()
    for _, t in corpus():
        w = words_of(t)
        seen.update(tuple(w[k : k + 35]) for k in range(len(w) - 34))
    found = rows_by_id(repeats.remove_repeats(docs))
    for i, t in corpus():
        w = words_of(t)
        gone = {p for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        assert found[i].kept_text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))


def test_tokens_equal_those_of_a_public_encoder(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    dice, parts = random.Random(3), ["a", "b", " ", "  ", "\n", "é", "'s", "1", "½", "日本", "-", "---", "🙂", "\x1c", "the", "ing", "́", " "]
    mixed = [(1000 + k, "".join(dice.choices(parts, k=dice.randrange(15)))) for k in range(3000)]
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame(mixed, "doc_id long, text string"))
    found = rows_by_id(byte_pairs.decode_tokens(byte_pairs.encode_texts(texts, ranks), ranks))
    for i, t in [*corpus(), *mixed]:
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == known.encode_ordinary(t or "")
        assert found[i].decoded.decode() == (t or "")


def test_mix_meets_targets(spark):
    rows = [(k, "abcd"[min(k // 10, 3)], 50 if k < 10 else 20) for k in range(2000)] + [(5000, None, 0)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, words long")
    found = mixing.mix(sized, F.col("words")).select("document.source", "size", "source_size", "target", "taken", "positions").collect()
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = (r.source_size, r.target)
        assert r.taken <= 3 * r.size and r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    whole = sum(r[2] for r in rows)
    assert {s: t for s, (_, t) in target.items() if s in ("a", "b", "c", None)} == {"a": 1500, "b": 600, "c": 600, None: 0}
    assert target["d"][1] == pytest.approx(whole - 2700)
    assert all(abs(taken[s] - t) <= 50 for s, (_, t) in target.items())


def test_positions_follow_the_demand_for_a_source(spark):
    """When a document is read, the words of its source read so far are what its schedule asks for by then."""
    rows = [(k, "abc"[k % 3], k % 41) for k in range(900)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, words long"), F.col("words")).select("document.source", "size", "target", "positions").collect()
    for source, early in (("a", 1.5), ("b", 1.0), ("c", 0.5)):
        reads, so_far = sorted((p, r.size, r.target) for r in found if r.source == source for p in r.positions), 0
        assert len(reads) > 100
        for position, size, target in reads:
            demand = early * position + (1 - early) * position**2
            assert demand * target == pytest.approx(so_far + size / 2, abs=0.01)
            so_far += size


def test_training_order_keeps_columns(docs):
    ordered = mixing.in_training_order(docs)
    assert ordered.columns == docs.columns and 0 < ordered.count() <= 3 * docs.count()


def test_chats_of_every_layout_read_back(spark):
    tricky = r"\### Assistant: </turn> <\turn a> ok"  # made up to look like control strings
    turns = spark.createDataFrame([(1, 0, "user", tricky), (1, 1, "assistant", tricky), (1, 2, "a>b c", None), (2, None, None, "x")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.chat_digests(turns).collect()}
    assert found[1].n_turns == 3 and found[1].loss_chars == len(tricky)
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n{tricky}\nassistant\n{tricky}\na>b c\n\n".encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"\nx\n").hexdigest()
    records = [{"conv_id": 1, "prompt": "q", "completion": "a"}, {"conv_id": 1, "instruction": "q", "input": "", "output": "a"}, {"conv_id": 1, "messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]}]
    for record in records:
        table = spark.read.json(spark.sparkContext.parallelize([json.dumps(record)]))
        assert [(r.turn, r.role, r.text) for r in chat.canonical_turns(table).orderBy("turn").collect()] == [(0, "user", "q"), (1, "assistant", "a")]
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1))


def test_rule_measures(docs):
    found = rows_by_id(quality_rules.judge(docs))
    for i, t in corpus():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", t or "") if x]
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        again = {p for k, x in enumerate(zip(w, w[1:], w[2:])) if seen[x] > 1 for p in range(k, k + 3)}
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words, found[i].base_failed) == (len(w), sum(map(len, w)), len(again), failed)


def test_rule_verdicts(spark):
    """Made-up texts that each break one rule or none, judged again in plain Python."""
    good = " ".join(f"the{k} of word{k}" for k in range(30))
    texts = [good, good + " #|<" * 40, good + " !!!!" * 30, good + "\n x of \n" + "same line\n" * 9, good.replace(" of ", " off "), " ".join(f"a{k % 10} {k % 7}" for k in range(70)),
             " ".join(f"extraordinarily{k}long of" + "x" * 40 for k in range(60)), good.replace(" of ", " OF ") + "\n\n \t\n", None]
    found = rows_by_id(quality_rules.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    kept = []
    for i, t in enumerate(texts):
        t = t or ""
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", t) if x]
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols, n = sum(x in "#*$%&|<>" for x in t), max(len(w), 1)
        measures = dict(
            chars_per_word=sum(map(len, w)) / n, symbols_per_word=symbols / n, exclamations_per_word=t.count("!") / n,
            stop_word_share=sum(x.lower() in quality_rules.STOP_WORDS for x in w) / n,
            duplicate_line_share=(len(lines) - len(set(lines))) / max(len(lines), 1),
        )
        assert (found[i].n_symbols, found[i].n_dup_lines) == (symbols, len(lines) - len(set(lines)))
        assert {m: found[i][m] for m in measures} == pytest.approx(measures)
        meets = all(measures[m] >= x if sign == ">=" else measures[m] <= x for m, sign, x in quality_rules.RULES)
        assert found[i].kept == (meets and not found[i].base_failed)
        kept += [i] * found[i].kept
    assert kept == [0, 7]


def test_word_frequencies_and_model(docs):
    found = rows_by_id(language_model.score_texts(docs, F.col("doc_id") % 4 != 0))
    tokens = {i: [*lowered(t), None] for i, t in corpus()}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens, found[i].held_out) == (len(ws), sum(w in counts for w in ws), n, i % 4 == 0)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert found[i].score < 0


def test_model_beats_word_frequencies_on_a_small_table(spark):
    """Made-up texts in which four words can follow each word, and half of which share a passage."""
    dice = random.Random(6)
    follow = {w: dice.sample(range(80), 4) for w in range(80)}

    def walk(n):
        path = [dice.randrange(80)]
        while len(path) < n:
            path.append(dice.choice(follow[path[-1]]))
        return path

    passage = walk(40)
    rows = [(k, " ".join(f"w{w}" for w in walk(40) + passage * (k % 2))) for k in range(60)]
    scores = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 != 0)
    held = scores.where("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert held.model / held.n > held.base / held.n + 0.5


def test_segments_by_hand():
    assert toxicity.top_segments([0, 1, 30], [2.0, 3.0, 4.0], 0.5) == [(0, 1, 5.0), (30, 30, 4.0)]
    assert toxicity.top_segments([0, 3], [2.0, 3.0], 0.5) == [(0, 3, 4.0)]


def test_segments_equal_repeated_search_for_the_best():
    """The best passage, then the best ones left and right of it, and so on, found by trying all."""
    dice = random.Random(9)

    def best(words, begin, end):
        tried = [(sum(words[a : b + 1]), a, b) for a in range(begin, end) for b in range(a, end)]
        score, a, b = max(tried, default=(0, 0, 0))
        return [*best(words, begin, a), (a, b, score), *best(words, b + 1, end)] if score > 0 else []

    for _ in range(60):
        places = sorted(dice.sample(range(24), dice.randrange(1, 12)))
        scores = [dice.uniform(0.1, 3) for _ in places]
        words = [-0.35] * 24
        for place, score in zip(places, scores):
            words[place] = score
        found, expected = toxicity.top_segments(places, scores, 0.35), best(words, 0, 24)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in expected])


def test_factorisation_machine_equals_the_sum_over_pairs():
    rng = np.random.default_rng(3)
    model = factorisation.FactorisationMachine(rng.normal(0, 0.5, (factorisation.FEATURES + 1, factorisation.RANK + 1)).astype(np.float32))
    rows = np.repeat([0, 1, 3], [5, 1, 9])
    numbers, values = rng.integers(0, factorisation.FEATURES, len(rows)), rng.random(len(rows)).astype(np.float32)
    expected = []
    for row in range(4):
        held = [(values[k], model.parameters[numbers[k]].astype(float)) for k in np.flatnonzero(rows == row)]
        pairs = sum(x * y * (v[1:] @ w[1:]) for k, (x, v) in enumerate(held) for y, w in held[:k])
        expected.append(model.parameters[-1, 0] + sum(x * v[0] for x, v in held) + pairs)
    assert model.margins(numbers, values, rows, 4)[0] == pytest.approx(np.array(expected), rel=1e-4, abs=1e-4)


def test_classifiers_on_held_out_texts(spark):
    """Made-up insults mark the toxic texts, and made-up clutter the poor ones."""
    dice = random.Random(8)
    words = [a + b for a in "ka lo mi ne".split() for b in "ra xe vi po".split()]
    rows = []
    for k in range(900):
        text, toxic, poor = dice.choices(words, k=80), k % 5 == 0, k % 3 == 0
        if toxic:
            text[30:40:2] = dice.choices(["grobulous", "snarkwit", "blorphead"], k=5)
        rows.append((k, " ".join(w + "###" if poor and dice.random() < 0.7 else w for w in text), 500, int(toxic), int(not poor)))
    table = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, toxic int, quality int")
    labels = table.where("doc_id % 4 != 0")
    toxic = {r.doc_id: r.predicted for r in toxicity.score_toxicity(table, labels).select("document.doc_id", "predicted").collect()}
    good = {r.doc_id: r.predicted for r in factorisation.score_quality(table, labels).collect()}
    held = [r for r in rows if r[0] % 4 == 0]
    assert sum(toxic[r[0]] == r[3] for r in held) > 0.95 * len(held)
    assert sum(good[r[0]] == r[4] for r in held) > 0.95 * len(held)


def test_labels_repeated_and_missing(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (1, 0), (2, 0), (3, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    found = toxicity.labelled_sample(docs, labels, "toxic", 100).collect()
    assert sorted((r.doc_id, r.text or "", r.toxic) for r in found) == [(1, "a", 1), (1, "b", 1), (2, "", 0)]


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [
        exact_dedup.equal_texts(none), toxicity.score_toxicity(none, labels), set_join.link_similar(none), repeats.remove_repeats(none), byte_pairs.encode_texts(none, {b"a": 0}),
        mixing.mix(none, F.lit(1)), factorisation.score_quality(none, labels), quality_rules.judge(none), language_model.score_texts(none, F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * 9


def test_rows_without_ids(spark):
    odd = spark.createDataFrame([(None, "a b c d e f", "s"), (None, "a b c d e f", "s"), (7, "a b c d e f", "s"), (None, "x", None)], "doc_id long, text string, source string")
    assert sorted((r.doc_id or 0, r.keep_id or 0) for r in exact_dedup.equal_texts(odd).collect()) == [(0, 0), (0, 7), (0, 7), (7, 7)]
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in set_join.link_similar(odd).collect()) == [(0, 0), (0, 7), (0, 7), (7, 7)]
    assert sorted(r.doc_id or 0 for r in set_join.drop_similar(odd).collect()) == [0, 7]
    assert exact_dedup.drop_copies(odd).count() == 2
