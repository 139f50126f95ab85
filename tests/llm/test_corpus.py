"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hostalytics.llm import bpe, chat, exact_dedup, line_dedup, mixing, pii, queries, secrets, simhash, topk, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, repeated rows and ids, nulls, an empty and a long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeorst", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [". ".join(" ".join(rng.choices(words, k=9)) for _ in range(rng.randint(1, 30))) for _ in range(40)]
    out = [(i, t, "en", f"s{i % 4}", len(t), "x") for i, t in enumerate(texts)]
    out += [(100 + i, texts[0], "en", "s0", None, None) for i in range(6)] + [out[3]] * 2
    out += [(200 + i, " ".join(texts[1].split()[:-1 - i]), None, None, 1, "") for i in range(5)]
    return out + [(300, None, None, None, None, None), (301, "", "en", "s1", 0, ""), (None, texts[2], "en", "s1", 3, "n"), (302, "ab " * 60_000, "en", "s2", 1, ""), (7, "other text", "en", "s3", 1, "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_groups_equal_all_pairs(docs, rows, none):
    got = simhash.near_groups(docs).collect()
    prints = sorted({r.fp for r in got})
    root = {p: p for p in prints}
    for _ in prints:
        for p in prints:
            for q in prints:
                if bin((p ^ q) & 2**64 - 1).count("1") <= 3:
                    root[p] = root[q] = min(root[p], root[q])
    lowest = {}
    for r in got:
        if r.id is not None:
            lowest[root[r.fp]] = min(lowest.get(root[r.fp], r.id), r.id)
    assert len(got) == len(rows)
    assert all(r.component_id == lowest.get(root[r.fp]) for r in got)
    assert simhash.keep_one_per_group(docs).count() == len(set(root.values()))
    assert simhash.near_groups(none).count() == simhash.keep_one_per_group(none).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_near_links_connect_close_fingerprints(spark, radius):
    rng = random.Random(radius)
    prints = {0}
    for _ in range(30):
        base = rng.getrandbits(64)
        prints |= {base, *(base ^ sum(1 << b for b in rng.sample(range(64), n)) for n in (1, 2, 3, 4, 5))}
    signed = [int(np.array(p, np.uint64).view(np.int64)) for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), radius).collect()

    def groups(pairs):
        root = {p: p for p in signed}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return [find(p) for p in signed]

    near = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & 2**64 - 1).count("1") <= radius]
    assert groups([(r.a, r.b) for r in links]) == groups(near)


def test_exact_copies(docs, rows, none):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    got = exact_dedup.copy_groups(docs, keep="largest").collect()
    assert len(got) == len(rows) and sum(r.kept for r in got) == len(groups)
    texts = {(r[0], exact_digest(r[1])): r[1] or "" for r in rows}
    for r in got:
        ids = groups[texts[r.id, r.digest]]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and {r.text or "" for r in kept.collect()} == set(groups)
    assert exact_dedup.copy_groups(none).count() == 0


def exact_digest(text):
    import hashlib
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_radix_trie_tells_strings_apart():
    rng, trie, seen = random.Random(1), exact_dedup.RadixTrie(), {}
    for _ in range(3000):
        key = bytes(rng.choices(b"ab", k=rng.randint(0, 9)))
        assert seen.setdefault(key, trie.slot(key)) is trie.slot(key)
    assert len({id(node) for node in seen.values()}) == len(seen)


def test_mix_meets_targets(docs, rows, none):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 2 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    largest = {s: max(r.size for r in got if r.source == s) for s in targets}
    assert all(abs(sum(r.copies * r.size for r in got if r.source == s) - t) <= 2 * largest[s] for s, t in targets.items())
    assert mixing.take_mix(docs).count() == sum(r.copies for r in got)
    assert mixing.take_mix(none).count() == 0


def test_tokens_equal_library_and_decode(spark, docs, rows):
    tiktoken = pytest.importorskip("tiktoken")
    tokens = bpe.read_ranks()
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rng, encoder = random.Random(2), bpe.Encoder(tokens)
    odd = ["", " " * 300, "=" * 500, "a \x1c b", "日本語 é 😀", "\n\n  x", "it's 12345"]
    for text in odd + ["".join(rng.choices("  \n'sdlltre012,.aeiouñé日😀", k=60)) for _ in range(500)]:
        ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
        assert ids == library.encode_ordinary(text) and "".join(bpe.decoded(ids, tokens, at_once=3)) == text
    trip = bpe.encode(docs, bpe.share_vocabulary(spark), round_trip=True)
    assert sorted(r.decoded for r in trip.collect()) == sorted(r[1] or "" for r in rows)


def test_small_vocabulary_from_a_file(tmp_path):
    path = tmp_path / "ranks"
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"abc"]
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    assert np.frombuffer(bpe.Encoder(bpe.read_ranks(str(path))).encode("xabcab"), "<i4").tolist() == [120, 257, 256]


# The personal data and credentials below are made up for the test.
def test_personal_data_spans(spark):
    texts = ["ñ mail jo.d@ex.org, ip 10.0.0.1 not 1.2.3.999", "card 4111 1111 1111 1111 or 4111111111111112", "call +34 600 123 456.", "bank account GB82 WEST 1234 5698 7654 32 ok",
             "a@b.c_x@d.e", "1" * 50_000, None, ""]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(pii.find_personal_data(F.col("t"))).collect()]
    assert [[(s.kind, t[s.start:s.end]) for s in spans] for t, spans in zip(texts, found) if spans] == [
        [("email", "jo.d@ex.org"), ("ip", "10.0.0.1")], [("card", "4111 1111 1111 1111")], [("phone", "+34 600 123 456")],
        [("iban", "GB82 WEST 1234 5698 7654 32")], [("email", "a@b.c"), ("email", "_x@d.e")]]


# The account numbers are published examples, the texts are made up for the test.
def test_account_numbers_before_capitals_and_digits(spark):
    numbers = ["ES91 2100 0418 4502 0005 1332", "DE89370400440532013000", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"{number}{after}" for number in numbers for after in (" Banco", " BIC ABCD", " 2024", ".", "")]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(pii.find_personal_data(F.col("t"))).collect()]
    assert [[t[s.start:s.end] for s in spans if s.kind == "iban"] for t, spans in zip(texts, found)] == [[number] for number in numbers for _ in range(5)]


def test_secrets_and_their_trigrams(spark):
    texts = ['Api_Key = "abc123x" tokenx', "AKIA" + "A" * 16 + " AKIASHORT", "ñ " + "0a" * 12, "password: abc", "secret=1 secret:abcdefg", None, ""]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(secrets.find_secrets(F.col("t"))).collect()]
    assert [[(s.kind, t[s.start:s.end]) for s in spans] for t, spans in zip(texts, found) if spans] == [
        [("assign", 'Api_Key = "abc123x')], [("access", "AKIA" + "A" * 16)], [("hex", "0a" * 12)], [("assign", "secret:abcdefg")]]
    assert secrets.trigram_query("AKIA[A-Z]+") == [{frozenset({b"aki", b"kia"})}]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).round(1).tolist()
    vectors[5:9] = [vectors[4]] * 4
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = topk.scaled(spark.createDataFrame([*enumerate(vectors), *odd], "i long, v array<double>"), "i", "v")
    got = [tuple(r) for r in topk.search(table, table.where("vec_id % 7 = 0")).orderBy("query_id", "rank").collect()]
    whole = np.floor(256 * np.array(vectors)).astype(int)
    expected = []
    for i in range(0, 300, 7):
        scores = whole @ whole[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        expected += [(i, n + 1, j, scores[j]) for n, j in enumerate(best)]
    assert got == expected


def test_later_repeats_are_deleted(docs, rows, none):
    seen, expected = set(), {}
    for doc, text in sorted({(r[0] if r[0] is not None else -1, r[1] or "") for r in rows}, key=lambda r: r[0]):
        if doc == 7:
            continue  # two texts share this id; their order follows from hashes
        parts = line_dedup.lines(text)
        full, gone = [i for i, p in enumerate(parts) if p.strip()], set()
        words = [len(parts[i].split()) for i in full]
        for at in range(len(full)):
            end = next((e for e in range(at + 1, len(full) + 1) if sum(words[at:e]) >= 4), None)
            if end:
                window = tuple(parts[i].strip() for i in full[at:end])
                gone |= set(full[at:end]) if window in seen else set()
                seen.add(window)
        expected[doc] = "".join(p for i, p in enumerate(parts) if i not in gone)
    got = {r.doc_id if r.doc_id is not None else -1: r.text for r in line_dedup.drop_repeated_runs(docs.where("doc_id is null or doc_id <> 7"), least_words=4).select("doc.doc_id", "clean.text").collect()}
    assert got == expected
    assert line_dedup.drop_repeated_runs(none).count() == 0


def test_passage_inside_other_texts_is_deleted_once(spark):
    passage = " ".join(f"word{i}{',' if i % 9 == 8 else ''}" for i in range(55))
    docs = spark.createDataFrame([(i, f"begin{i} {passage} end{i} here. Own words of text {i}.") for i in range(3)], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(docs).select("doc.doc_id", "clean.text").collect()}
    assert [("word30" in left[i], f"text {i}" in left[i]) for i in range(3)] == [(True, True), (False, True), (False, True)]


def test_repeats_are_deleted_up_to_their_last_line(spark):
    long, short = " ".join(f"word{i}" for i in range(45)), " ".join(f"end{i}" for i in range(12))
    docs = spark.createDataFrame([(i, f"{long}\n{short}\nOwn words of text {i}.") for i in range(2)] + [(2, f"{long}\n{short}")], "doc_id long, text string")
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(docs).select("doc.doc_id", "clean.text").collect()}
    assert (left[1], left[2]) == ("Own words of text 1.", "") and short in left[0]


def test_repeats_under_text_ids(spark):
    passage = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([("b", f"{passage}\nOwn words."), ("a", f"{passage}\nOthers."), (None, "short"), ("c", None)], "name string, text string")
    left = {r.name: r.text for r in line_dedup.drop_repeated_runs(docs, "name").select("doc.name", "clean.text").collect()}
    assert left == {"a": f"{passage}\nOthers.", "b": "Own words.", None: "short", "c": ""}


def test_every_repeated_run_of_whole_lines_is_deleted(spark):
    rng = random.Random(6)
    pool = [" ".join(f"w{i}" for _ in range(rng.choice([1, 2, 3, 5, 9, 14]))) for i in range(40)]
    texts = []
    for _ in range(60):
        runs = [pool[at:at + rng.randint(1, 9)] for at in rng.choices(range(38), k=4)]
        texts.append([line for run in runs for line in [*run, f"own{rng.random()}"]])
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        gone = set()
        for at in range(len(text)):
            for end in range(at + 1, len(text) + 1):
                run = tuple(text[at:end])
                if sum(len(line.split()) for line in run) >= 12:
                    gone |= set(range(at, end)) if run in seen else set()
                    seen.add(run)
        expected[doc] = "".join(line + "\n" for i, line in enumerate(text) if i not in gone)
    docs = spark.createDataFrame([(i, "".join(line + "\n" for line in text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_runs(docs, least_words=12).select("doc.doc_id", "clean.text").collect()} == expected


@pytest.mark.parametrize("passage", ["山中有一座古老的寺庙，每天清晨钟声响起。远处的河水慢慢流向大海。", "ภูเขาสูงมีวัดเก่า แม่น้ำไหลลงสู่ทะเลทุกวัน ", "\t".join(f"word{i}" for i in range(30)) + ".\t"])
def test_repeats_without_spaces_are_deleted(spark, passage):
    docs = spark.createDataFrame([(i, f"{passage}Own{i} words") for i in range(2)], "doc_id long, text string")
    left = {r.doc_id: r.text.strip() for r in line_dedup.drop_repeated_runs(docs).select("doc.doc_id", "clean.text").collect()}
    assert left == {0: f"{passage}Own0 words", 1: "Own1 words"}


def test_lines_and_words_of_odd_texts():
    assert line_dedup.lines("你好，世界！？\n再见。a.\tb, c") == ["你好，", "世界！？\n", "再见。", "a.", "\tb,", " c"]
    assert [line_dedup.count_words(t) for t in ("a  b\tc", "iPhone 的价格，好", "é\xa0b", "-")] == [3, 5, 2, 1]
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choices("ab é.,!?;\n ", k=40))
        assert line_dedup.lines(text) == line_dedup.lines(text + "\t")[:-1] + [line_dedup.lines(text + "\t")[-1][:-1]] or text[-1] in ".,!?;\n"


# The turns are made up for the test.
def test_snapshots_collapse(spark):
    turns = [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "bye <|im_end|>")]
    chats = [(1, turns[:1]), (2, turns[:2]), (3, turns), (4, turns), (5, turns[1:]), (6, [(0, "user", None)]), (None, turns)]
    table = spark.createDataFrame([(c, *t) for c, own in chats for t in own] + [(3, *turns[0])], "conv_id long, turn long, role string, text string")
    for part in (1000, 2):
        assert sorted(r.conv_id for r in chat.maximal(table, part).collect()) == [3, 5, 6]
    text = {r.conv_id: r.text for r in chat.render(table).collect()}[3]
    assert text.count(chat.END) == 3 and text.startswith("<|im_start|>user\nhi<|im_end|>\n")


def test_long_chat_is_one_text(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"line {i}") for i in range(1500)]
    rows = chat.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns) for r in rows] == [(1, 1500)]
    assert rows[0].text == "".join(f"{chat.BEGIN}{role}\n{text}{chat.END}\n" for _, _, role, text in turns)


def test_repeated_vectors_count_once(spark):
    rows = [(i, [i, 1]) for i in range(6)]
    table = spark.createDataFrame(rows + rows[:3] * 2, "vec_id long, vector array<long>")
    got = [tuple(r) for r in topk.search(table, table.where("vec_id = 2"), k=3).orderBy("rank").collect()]
    assert got == [(2, 1, 5, 11), (2, 2, 4, 9), (2, 3, 3, 7)]


@pytest.mark.parametrize("text", ["@zonker", "1zonker", "stop!zonker", "𝐙𝐎𝐍𝐊𝐄𝐑", "z0nker", "Zönker", "зzonker".replace("з", "-")])
def test_disguised_words_are_found(text):
    automaton = toxicity.Lexicon({"zonker": 2.0}).automaton()
    assert [w for _, _, w in toxicity.hits(toxicity.fold(text), automaton, toxicity.plain(text))] == [2.0]
    assert not toxicity.hits(toxicity.fold("azonker"), automaton, toxicity.plain("azonker"))


def test_toxicity_on_held_out_labels(spark, none):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    made = []
    for i in range(600):
        toxic = i % 3 == 0
        own = rng.choices(words, k=60)
        for at in rng.sample(range(60), 3 if toxic else 0):
            own[at] = rng.choice(["zonker", "z0nkers", "Zönkish", "quiblit"])
        made.append((i, " ".join(own), int(toxic)))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int").cache()
    lexicon = toxicity.learn(table, table.where(~toxicity.held_out(F.col("doc_id"))))
    scored = table.where(toxicity.held_out(F.col("doc_id"))).select("toxic", toxicity.score(F.col("text"), lexicon).alias("score")).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 0.95 * len(scored)
    assert not toxicity.learn(none, table).weights


def test_queries_run_on_odd_tables(spark, odd_dir):
    for job in (queries.near_duplicates, queries.personal_data, queries.toxic_documents, queries.repeated_passages, queries.nearest_vectors,
                queries.source_mix, queries.exact_copies, queries.token_digests, queries.chat_texts, queries.leaked_secrets):
        assert job(spark, odd_dir).count() > 0, job.__name__


def test_encoder_keeps_few_states_of_rare_words():
    import random

    made, ranks = random.Random(5), bpe.read_ranks()
    transducer = bpe.Transducer(ranks)
    for _ in range(20_000):  # made-up words that share no endings
        word = bytes(made.choices(b"abcdefghijklmnopqrstuvwxyz", k=14))
        assert b"".join(ranks[i] for i in transducer.encode(word)) == word
    assert len(transducer.states) <= 60_000
