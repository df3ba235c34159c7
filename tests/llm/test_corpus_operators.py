"""Each corpus operator on small rows made here, against plain versions of the same rules."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import (components, decontamination, language, line_templates, packing, quality, secret_scan, sharding,
                          simhash, storage, substrings, token_files, tokens)
from starmart.llm.tokens import Encoder, vocabulary
from starmart.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, own string, text_ string, left string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


LONG = prose(1, 3000)
#: Texts made up for the tests: NULL, empty, white space, repeats, near copies, a long word, a very long text.
TEXTS = [None, "", " \n\t ", "one", prose(2, 60), prose(2, 60), prose(2, 60) + " omega", LONG, LONG + " end", "x" * 5000,
         "é ß 漢字   \x1c ok", "12 34 !!", "a  b\n \n c\n", prose(3, 200), "aaaa " * 300]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under increasing ids, one row repeated, one without id, and columns with names used inside."""
    rows = [(i, t, "en", "src", 1, "x", "y", "z") for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, prose(2, 60), None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys(range(101, 130), 100)}


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = simhash.simhash_components(docs).collect()
    assert len(rows) == docs.count()
    got = {r.doc_id: r for r in rows}
    bits = {i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    assert {i: int(got[i].fingerprint, 16) for i in bits} == bits
    group = {i: i for i in bits}
    for _ in bits:
        for a in bits:
            group[a] = min(group[b] for b in bits if (bits[a] ^ bits[b]).bit_count() <= 3)
    assert {i: got[i].component_id for i in bits} == group
    assert got[None].component_id == 4
    assert simhash.simhash_components(empty).count() == 0


def test_ties_among_many_members_match_all_pairs():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**63, 12)
    members = np.unique([int(b) ^ sum(1 << int(k) for k in draw.integers(0, 60, draw.integers(0, 5))) for b in base for _ in range(20)])
    label = {int(m): int(m) for m in members}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x
    tied = dict.fromkeys(label)
    for a, b in simhash.links_within(members.astype(np.int64), 3):
        tied[a] = b
    for a in label:
        for b in label:
            if (a ^ b).bit_count() <= 3 and root(a) != root(b):
                label[max(root(a), root(b))] = min(root(a), root(b))
    assert {m: (tied[m] if tied[m] is not None else m) for m in label} == {m: root(m) for m in label}


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50 + 1).cast("int")).alias("text"),
                                    F.concat(F.lit("s"), F.col("id") % 7).alias("source"))
    rows = sharding.kd_shards(many, ["source", "doc_id", "size"], shards=6).collect()
    size, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == 8 + 2 * (r.doc_id % 50 + 1)
        assert r.text_crc32 == zlib.crc32(b"ab" * (r.doc_id % 50 + 1))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == 3000 and set(size) == set(range(6))
    assert max(size.values()) - min(size.values()) < 250
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    odd = sharding.kd_shards(docs, ["source", "doc_id"], target_bytes=10_000).collect()
    assert len(odd) == docs.count() and len({(r.shard, r.slot) for r in odd}) == len(odd)
    assert sharding.kd_shards(empty, ["source"], shards=3).count() == 0


def test_shards_follow_texts_that_share_a_long_start(spark):
    rows = [(i, "abcdefgh", f"https://example.org/{'pq'[i % 2]}") for i in range(400)]
    found = sharding.kd_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["source"], shards=2)
    assert {(r.doc_id % 2, r.shard) for r in found.collect()} == {(0, 0), (1, 1)}


def test_languages_of_mixed_and_odd_texts(spark, docs, empty):
    # Two made-up languages that differ in their syllables.
    speech = {"aa": ["bako", "tumi", "kora", "bami", "toku"], "zz": ["schel", "grent", "pflich", "strend", "blerch"]}
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice(speech[lang]) for _ in range(50)), lang) for i in range(60) for lang in [("aa", "zz")[i % 2]]]
    rows += [(100, rows[0][1] + " " + " ".join(rows[1][1].split()[:20]), None), (101, None, "aa"), (102, "12 !", "zz"), (103, "", None)]
    got = by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 40))
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:60])
    assert got[100].lang_pred == "aa" and 0.65 < got[100].score < 0.78
    assert [(got[i].lang_pred, got[i].score) for i in (101, 102, 103)] == [("und", 0.0)] * 3
    assert language.identify_languages(docs).count() == docs.count()
    assert language.identify_languages(empty).count() == 0


def test_texts_in_three_languages_are_kept(spark):
    # Three made-up languages that differ in their syllables, and a text with a third of its words in each.
    speech = {"aa": ["bako", "tumi", "kora", "bami"], "yy": ["xiv", "quiv", "vixi", "quix"], "zz": ["schel", "grent", "pflich", "strend"]}
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice(words) for _ in range(50)), lang) for i in range(20) for lang, words in [list(speech.items())[i % 3]]]
    rows += [(100, " ".join(rows[i][1] for i in range(3)), None), (101, "12 !", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert set(by_id(kept)) == {*range(20), 100}


def test_forward_backward_matches_all_label_sequences():
    from itertools import product
    draw = np.random.default_rng(0)
    scores, moves = draw.normal(size=(7, 3)), draw.normal(size=(3, 3))
    starts = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    chance, pairs = language.forward_backward(scores, starts, moves)
    want, want_pairs = np.zeros((7, 3)), np.zeros((3, 3))
    for a, b in ((0, 3), (3, 7)):
        total, part, joint = 0.0, np.zeros((b - a, 3)), np.zeros((3, 3))
        for path in product(range(3), repeat=b - a):
            p = np.exp(sum(scores[a + i, y] for i, y in enumerate(path)) + sum(moves[x, y] for x, y in zip(path, path[1:])))
            total += p
            for i, y in enumerate(path):
                part[i, y] += p
            for x, y in zip(path, path[1:]):
                joint[x, y] += p
        want[a:b] = part / total
        want_pairs += joint / total
    assert np.allclose(chance, want) and np.allclose(pairs, want_pairs)


def test_labels_without_counted_moves_are_the_same():
    draw = np.random.default_rng(1)
    scores, moves, starts = draw.normal(size=(900, 3)), draw.normal(size=(3, 3)), draw.random(900) < 0.1
    chance, _ = language.forward_backward(scores, starts, moves)
    alone, pairs = language.forward_backward(scores, starts, moves, count_moves=False)
    assert np.array_equal(alone, chance) and not pairs.any()


def test_new_words_are_scored_together(monkeypatch):
    monkeypatch.setattr(language, "SCORED_AT_ONCE", 4)
    model = language.train([("aa", prose(1, 40)), ("bb", "schel grent pflich strend " * 10)])
    scores = language.Scores(model)
    numbers = [scores[w] for w in ["12", *WORDS, "Alpha,", "!"]]
    assert numbers[0] == numbers[-1] == 0 and numbers[1] == numbers[-2]
    table = scores.table()
    assert len(table) == len(WORDS) + 1 and not table[0].any()
    for word, number in zip(WORDS, numbers[1:]):
        assert np.allclose(table[number], model.weights[language.features(word, model.lexicon)].sum(0), atol=1e-5)
    assert scores["omega"] == len(table) and len(scores.table()) == len(table) + 1


def test_quality_counts_and_verdicts(spark, docs, empty):
    text = b"a b c a b c\n#x | y\n#x | y\n\n a\xc3\xa9"
    assert quality.rule_counts(text) == (13, 16, 4, 1, 12)
    rows = [(i, prose(i, 80) if i % 4 else " ".join(f"buy{j % 9}!!" for j in range(i, i + 80))) for i in range(200)]
    own = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(120)] + [(1, None)], "doc_id long, quality int")
    got = by_id(quality.judge_quality(own, labels))
    assert all((got[i].probability >= 0.5) == bool(i % 4) for i in range(120, 200))
    assert all(got[i].base_failed and not got[i].kept for i in (500, 501))
    unlabelled = quality.judge_quality(docs, labels.limit(0)).collect()
    assert all(r.probability is None and r.kept != r.base_failed for r in unlabelled) and len(unlabelled) == docs.count()
    assert quality.judge_quality(empty, labels).count() == 0


def test_toxic_texts_of_good_quality_are_rejected(spark):
    # Made-up texts; every fifth has one insult in it.
    rows = [(i, prose(i, 40) + (" you idiot " if i % 5 == 0 else " ") + prose(i + 1000, 40)) for i in range(300)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    got = by_id(quality.judge_quality(own, labels))
    assert all(got[i].kept == (i % 5 > 0) for i in range(300) if not got[i].base_failed)
    assert any(not got[i].base_failed for i in range(200, 300, 5))


def plainly_removed(texts, length):
    """For each text its bytes, how many of them lie in repeated strings, and a hash of the others."""
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    want = []
    for t in texts:
        cover = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if times[t[i : i + length]] > 1:
                cover[i : i + length] = True
        want.append((len(t), int(cover.sum()), hashlib.sha256(bytes(b for b, c in zip(t, cover) if not c)).hexdigest()))
    return want


def test_repeated_strings_match_brute_force(docs, empty):
    length = 40
    texts = [(t or "").encode() for t in TEXTS] + [TEXTS[4].encode(), TEXTS[4].encode()]
    want = plainly_removed(texts, length)[: len(TEXTS)]
    rows = substrings.drop_repeated_spans(docs, length).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in rows}
    assert [got[i] for i in range(len(TEXTS))] == want and len(rows) == docs.count()
    assert substrings.drop_repeated_spans(empty, length).count() == 0


def test_a_passage_in_very_many_texts_is_not_sorted_in_one_place(spark, monkeypatch):
    most, whole = substrings.CONTEXTS_A_TASK, substrings.repeated_starts

    def bounded(contexts, length):
        assert len(contexts) <= most
        return whole(contexts, length)
    monkeypatch.setattr(substrings, "repeated_starts", bounded)
    passage, own = prose(5, 20), [hashlib.sha512(str(i).encode()).hexdigest() for i in range(1500)]
    texts = [f"{t[:64]}{passage}{t[64:]}" for t in own]
    got = substrings.drop_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 40).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, hashlib.sha256(r.kept).hexdigest()) for r in got}
    assert found == dict(enumerate(plainly_removed([t.encode() for t in texts], 40)))


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcdefgh"])
def test_suffix_order_finds_all_repeats(letters):
    draw = random.Random(len(letters))
    for _ in range(60):
        base = bytes(draw.choice(letters) for _ in range(90))
        parts = [base[a : a + draw.randint(0, 50)] for a in (draw.randint(0, 40) for _ in range(draw.randint(1, 6)))]
        times = Counter(p[i : i + 24] for p in parts for i in range(len(p) - 23))
        assert [x.tolist() for x in substrings.repeated_starts(parts, 24)] == [
            [times[p[i : i + 24]] > 1 for i in range(len(p) - 23)] for p in parts]


def test_secrets_by_pattern_and_checksum(docs, empty):
    # All credentials here are made up for the test.
    body = "A1b2C3d4E5" * 3
    good = f"ghp_{body}{secret_scan.checksum(body.encode()).decode()}"
    text = (f"é Password: 'hunter22hunter' PASSWD=short secret=token=abcdefghij api_key : \"k-12345678\" AKIAABCDEFGHIJKL12 "
            f"{'0af9' * 8} {good} {good[:-1]}{'0' if good[-1] != '0' else '1'}")
    found = [(k, text[a:b]) for k, a, b in secret_scan.secret_spans(text.encode(), secret_scan.keyword_finder())]
    assert found == [("assign", "Password: 'hunter22hunter"), ("assign", "secret=token=abcdefghij"), ("assign", 'api_key : "k-12345678'),
                     ("access", "AKIAABCDEFGHIJKL12"), ("hex", "0af9" * 8), ("github", good)]
    assert secret_scan.scan_secrets(docs).where("size(spans) = 0").count() == docs.count()
    assert secret_scan.scan_secrets(empty).count() == 0


def test_benchmark_items_are_found_despite_edits(spark, docs, empty):
    item = prose(77, 40)
    changed = item.replace("alpha", "alphq", 1).replace("theta", "thta", 1)
    own = spark.createDataFrame([(1, LONG + "\n" + item.upper().replace(" ", "\n") + " " + LONG), (2, prose(8, 90) + " " + changed),
                                 (3, prose(9, 400)), (4, None), (5, ""), (6, item[:120])], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, "ab"), (13, "never seen text of a benchmark")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_matches(own, items).collect()}
    assert set(got) == {(1, 10), (2, 10)} and got[1, 10] == 0 and 0 < got[2, 10] <= 2
    assert decontamination.benchmark_matches(docs, items).count() == 0
    assert decontamination.benchmark_matches(empty, items).count() == 0
    assert decontamination.benchmark_matches(own, items.limit(0)).count() == 0


def fewest_edits(item, text):
    """Fewest edits that turn ``item`` into any part of ``text``, over all places."""
    cost = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(cost[j - 1] + (char != other), cost[j] + 1, new[-1] + 1))
        cost = new
    return min(cost)


@pytest.mark.parametrize("hits", [7, 300, 1 << 20])
def test_benchmark_matches_agree_with_a_search_of_all_places(monkeypatch, hits):
    monkeypatch.setattr(decontamination, "HITS", hits)
    draw = random.Random(hits)
    items = [(i, prose(i, draw.randrange(9, 16)).encode()) for i in range(12)] + [(12, b"abab " * 12)]
    matcher, matched = decontamination.Matcher(items, 0.1), 0
    for seed in range(25):
        text = bytearray(b" ".join([prose(100 + seed, 10).encode(), draw.choice(items)[1], b"abab " * draw.randrange(14),
                                    draw.choice(items)[1], prose(200 + seed, 5).encode()]))
        for _ in range(draw.randrange(16)):
            at = draw.randrange(len(text))
            text[at : at + draw.randrange(2)] = draw.choice([b"", b"q", b"z"])
        least = {i: fewest_edits(item, bytes(text)) for i, item in items}
        want = {i: n for i, n in least.items() if n <= len(dict(items)[i]) // 10}
        assert {i: n for i, n, _ in matcher.matches(bytes(text))} == want
        matched += len(want)
    assert matched > 20


def test_first_fit_matches_a_plain_search():
    draw = random.Random(4)
    sizes = sorted((draw.randint(1, 100) for _ in range(300)), reverse=True)
    bins, want = [], []
    for s in sizes:
        at = next((i for i, used in enumerate(bins) if used + s <= 100), len(bins))
        if at == len(bins):
            bins.append(0)
        want.append((at, bins[at]))
        bins[at] += s
    assert packing.first_fit(sizes, 100) == want


def test_encoder_gives_the_tokenizers_ids(spark):
    vocab = vocabulary(spark).value
    plain, own = Tokenizer.from_str(vocab), Encoder(vocab)
    odd = ["  a   b\n\n  c\n \nd ", "don't we'll 'x' 3.14, a²b", "　x\u0085y \x1fz\x1c", "a<|endoftext|>b", ".. ,a .b\n"]
    for text in [*odd, *(t or "" for t in TEXTS)]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_have_the_tokenizers_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "AT_ONCE", 5000)
    vocab, draw = vocabulary(spark).value, random.Random(6)
    parts = [*"abZ'’ \n\t\r\x0b\x1c\x1f09.,-é²Ⅷ漢\xa0\u3000\x85\u2003\u0301_¡٣", "'s", "'ll", "  ", "\n\n", " Of", "the", "😀"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(10_000)] + ["a<|endoftext|> b", None, ""]
    plain, got = Tokenizer.from_str(vocab), list(Encoder(vocab).encode_all(texts))
    assert len(got) == len(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_a_word_of_many_texts_is_encoded_once(spark, monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_PIECES", 0)
    own, asked = Encoder(vocabulary(spark).value), []
    tokenize = own.tokenize
    monkeypatch.setattr(own, "tokenize", lambda word: asked.append(word) or tokenize(word))
    assert len(list(own.encode_all(prose(i, 50) for i in range(100)))) == 100
    assert len(asked) == len(set(asked)) <= 2 * len(WORDS)  # at the start of a text, and after a space


def test_packed_pieces_hold_every_id_once(spark, docs, empty):
    vocab = vocabulary(spark)
    rows = packing.pack_documents(docs, vocab, length=256, end_id=0, group_documents=6).collect()
    whole, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        whole[r.doc_id].setdefault(r.start, r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    own = Encoder(vocab.value)
    for i, text in enumerate(TEXTS):
        assert b"".join(ids for _, ids in sorted(whole[i].items())) == own.encode(text or "") + bytes(4)
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(empty, vocab).count() == 0


def test_recurring_lines_stay_in_their_first_document(spark, docs, empty):
    rows = [(i, f"Page {i} of the report\nown words {WORDS[i % 9]} of text {WORDS[i]}\n\n---\n{i} {i}") for i in range(12)]
    rows += [(50, "Item 1 is in stock\nItem 2 is in stock\n" * 8), (51, None), (52, ""), (None, "Page 4 of the report")]
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_documents=10))
    assert got[0].text == rows[0][1] and got[0].n_dropped == 0
    assert all(got[i].text == rows[i][1].split("\n", 1)[1] and got[i].n_dropped == 1 for i in range(1, 12))
    assert got[50].text == rows[12][1] and got[51].text is None and got[52].text == "" and got[None].text == ""
    odd = line_templates.drop_recurring_lines(docs, min_documents=2)
    assert odd.count() == docs.count() and set(docs.columns) < set(odd.columns)
    assert line_templates.drop_recurring_lines(empty).count() == 0


def test_short_lines_recur_too(spark):
    rows = [(i, f"All rights reserved.\nown{WORDS[i]}\nThe.\n\n}}") for i in range(12)]
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0].text == rows[0][1] and all(got[i].text == f"own{WORDS[i]}\n\n}}" for i in range(1, 12))


def plain_recurring(texts, least):
    """The positions of lines to drop, by the same rules over all lines in plain Python."""
    lines = {(i, at): line for i, t in texts for at, line in enumerate(t.split("\n")) if re.search(r"\w", line)}

    def masked(line):
        general = [("<*>" if re.search(r"[\d@/=_]", w) else w) for w in line.split(" ")]
        return general if sum(any(c.isalpha() for c in w) for w in general) >= min(2, len(general) / 2) else line.split(" ")

    def shared(keys):
        holders = defaultdict(set)
        for (i, _), key in keys:
            holders[key].add(i)
        return {key: min(own) for key, own in holders.items() if len(own) >= least}
    whole = {at: tuple(masked(line)) for at, line in lines.items()}
    common = shared(whole.items())
    dropped = {at for at, key in whole.items() if key in common and common[key] != at[0]}
    rest = {at: (len(w), w[:2], w) for at, w in whole.items() if w not in common and len(w) > 2}
    leaves = shared((at, leaf[:2]) for at, leaf in rest.items())
    rest = {at: leaf for at, leaf in rest.items() if leaf[:2] in leaves}
    constant = shared((at, (leaf[:2], p, w)) for at, leaf in rest.items() for p, w in enumerate(leaf[2]))
    general = {}
    for at, leaf in rest.items():
        words = tuple(w if (leaf[:2], p, w) in constant else None for p, w in enumerate(leaf[2]))
        field = [p for p, w in enumerate(words) if w is None]
        fixed = sum(w is not None and any(c.isalpha() for c in w) for w in words)
        if field and field[-1] - field[0] == len(field) - 1 and fixed >= 2 * len(field):
            general[at] = words
    common = shared(general.items())
    return dropped | {at for at, key in general.items() if common.get(key, at[0]) != at[0]}


def test_names_in_a_shared_line_are_a_variable_field(spark):
    names = "Anna Omar Mei Lars Ines Tariq Olga Juan Aiko Femi Noor Petra".split()
    rows = [(i, f"Posted by {name}\nown{name} text") for i, name in enumerate(names)]
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got[0].text == rows[0][1] and all(got[i].text == f"own{names[i]} text" for i in range(1, 12))


def test_recurring_lines_agree_with_a_plain_version(spark):
    draw = random.Random(11)
    frames = ["posted by {} at noon", "posted by {} {} at {}", "see {} for more of {}", "page {} of the {} report", "{} {} {}", "{}"]
    texts = [(i, "\n".join(draw.choice(frames).format(*(draw.choice([*WORDS, "12", "v1.5", "the"]) for _ in range(3)))
                           for _ in range(draw.randrange(1, 9)))) for i in range(150)]
    got = by_id(line_templates.drop_recurring_lines(spark.createDataFrame(texts + texts[:9], "doc_id long, text string"), 6))
    dropped = plain_recurring(texts, 6)
    assert 50 < len(dropped)
    for i, text in texts:
        assert got[i].text == "\n".join(line for at, line in enumerate(text.split("\n")) if (i, at) not in dropped)


def test_token_files_give_back_all_ids_in_order(spark, docs, empty):
    vocab, own = vocabulary(spark), None
    own = Encoder(vocab.value)
    for df in (docs, empty):
        path = fresh_dir(spark, "tokens")
        token_files.write_token_files(df, path, vocab, end_id=2)
        rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
        assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]][: len(rows)]
        want = sorted(((-1 if r.doc_id is None else r.doc_id), r.text or "") for r in df.select("doc_id", "text").collect())
        assert [(-1 if r.doc_id is None else r.doc_id, r.ids) for r in rows] == [
            (i, own.encode(t) + b"\2\0\0\0") for i, t in want]


def test_numbers_of_every_width_round_trip():
    ids = np.concatenate([np.arange(70_000), np.zeros(9), [2**24 + 5]]).astype("<u4")
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_constant_words_are_looked_up_without_a_shuffle(spark):
    rows = [(i, f"Posted by {name} in the garden") for i, name in enumerate(WORDS)]
    own = F.struct("doc_id", F.xxhash64("line").alias("version")).alias("own")
    lines = spark.createDataFrame(rows, "doc_id long, line string").select(own, F.lit(0).alias("at"), "line", F.lit(6).alias("leaf"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = line_templates.counted_templates(lines, 10)
        plan = found._jdf.queryExecution().executedPlan().toString()
        templates = found.select("template").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert templates == 1 and found.count() == len(WORDS)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_intermediate_tables_are_stored_compactly(spark):
    assert all(f.endswith(".zstd.parquet") for f in storage.stored(spark.range(9), "numbers").inputFiles())
